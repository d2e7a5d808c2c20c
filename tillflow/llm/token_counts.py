"""Count the tokens of every text without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.tokenizing import piece_cache, batches_by_size


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens the tokenizer file gives a text, without begin or end tokens; null and empty have none.

    Each Arrow batch is cut into batches of about equal length, and texts are split where no token can
    cross, so a very long text costs no more memory than many short ones.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = piece_cache(tokenizer, len)
        for texts in batches:
            counts: list[int] = []
            for batch in batches_by_size(texts):
                counts += [sum(map(lengths.__getitem__, pieces)) for pieces in lengths.split(batch)]
            yield pd.Series(counts, dtype="int64")

    return count(text)

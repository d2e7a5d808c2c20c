"""Encode texts with public tokenizers, each distinct piece of text once.

Neither kind of tokenizer supported here merges across a single space between
two visible characters, so texts can be split there without changing a token.
Corpora repeat most of the pieces, which makes encoding the distinct ones in
batches several times faster than encoding whole texts, and it keeps very long
texts from reaching the tokenizer in one go.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from types import ModuleType
from typing import Any

import numpy as np

#: Characters of the pieces in a generation. Two are kept; pieces that neither has met are encoded again.
KEPT_CHARACTERS = 2_500_000
#: Pieces encoded as one text.
JOINED = 500


class JsonTokenizer:
    """A byte-level BPE file of the ``tokenizers`` library."""

    #: Visible characters with the white space before them; longer white space joins what is on both sides of it.
    _piece = re.compile(r"[\s▁]*[^\s▁]+(?:(?![ \n][^\s▁])[\s▁]+[^\s▁]*)*|[\s▁]+")
    #: A piece with text before and after it.
    _inner = re.compile(r"[ \n][^\s▁](?:.*[^\s▁])?", re.S)

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_file(path)
        # In byte-level vocabularies, a token has one character for each byte it stands for.
        tokens = self._library.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(tokens.values(), default=-1) + 1, np.int64)
        self._bytes[list(tokens.values())] = list(map(len, tokens))

    def split(self, text: str) -> list[str]:
        return self._piece.findall(text)

    def encode(self, piece: str) -> list[int]:
        return self._library.encode(piece, add_special_tokens=False).ids

    def _encode_each(self, pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in self._library.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode_batch(self, pieces: list[str]) -> list[list[int]]:
        """The ids of every piece. Pieces that could follow each other in a text are encoded together, which is faster."""
        inner = self._inner.fullmatch
        groups = [list(x) for x in batched([i for i, piece in enumerate(pieces) if inner(piece)], JOINED)]
        ids: list[list[int] | None] = [None] * len(pieces)
        for group, joined in zip(groups, self._encode_each(["".join(map(pieces.__getitem__, x)) for x in groups])):
            ends = np.cumsum([len(pieces[i].encode("utf-8", "replace")) for i in group])
            reached = np.cumsum(self._bytes[joined])
            cuts = np.searchsorted(reached, ends)
            if len(joined) and reached[-1] == ends[-1] and (reached[cuts] == ends).all():
                for i, start, end in zip(group, [0, *(cuts + 1).tolist()], (cuts + 1).tolist()):
                    ids[i] = joined[start:end]
        rest = [i for i, known in enumerate(ids) if known is None]
        for i, known in zip(rest, self._encode_each([pieces[i] for i in rest])):
            ids[i] = known
        return ids


class PieceTokenizer:
    """A BPE model file of the ``sentencepiece`` library, which puts a space in front of every text itself."""

    _boundary = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)

    def split(self, text: str) -> list[str]:
        return self._boundary.split(text) if text else []

    def encode(self, piece: str) -> list[int]:
        return self._library.encode(piece)

    def encode_batch(self, pieces: list[str]) -> list[list[int]]:
        return self._library.encode(pieces, num_threads=1)


def load_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    return JsonTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


def batches_by_size(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about equal length in characters; null becomes empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= characters:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceCache(dict):
    """What each piece of text is encoded to, in the form that ``form`` gives its ids."""

    def __init__(self, path: str, form: Callable[[list[int]], Any]):
        super().__init__()
        self._tokenizer = load_tokenizer(path)
        self._form = form
        self._older: dict[str, Any] = {}
        self._characters = 0

    def split(self, texts: Iterable[str]) -> list[list[str]]:
        """Each text cut where no token can cross. All pieces are known afterwards, until the next call."""
        if self._characters > KEPT_CHARACTERS:
            self._older = dict(self)
            self.clear()
            self._characters = 0
        split = [self._tokenizer.split(text) for text in texts]
        new = set().union(*split).difference(self)
        met = new.intersection(self._older)
        self.update((piece, self._older[piece]) for piece in met)
        unmet = list(new - met)
        self.update(zip(unmet, map(self._form, self._tokenizer.encode_batch(unmet))))
        self._characters += sum(map(len, new))
        return split


def _caches() -> dict[str, PieceCache]:
    """The caches of this Python process.

    Functions that travel with their code get new globals in every task, so the caches are kept in a module of
    their own.
    """
    return vars(sys.modules.setdefault("tillflow_piece_caches", ModuleType("tillflow_piece_caches"))).setdefault("caches", {})


def piece_cache(path: str, form: Callable[[list[int]], Any]) -> PieceCache:
    """The cache for a tokenizer file and a form, told apart by the form's name. It outlives the task, but no other cache does."""
    key = f"{form.__name__} {path}"
    if key not in _caches():
        release_pieces()
        _caches()[key] = PieceCache(path, form)
    return _caches()[key]


def release_pieces() -> None:
    """Free what earlier tasks of this process have kept, for work that needs the memory."""
    _caches().clear()

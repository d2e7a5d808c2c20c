"""A second reading of rejected lines, which mends fields sent with the wrong JSON type.

Producers sometimes quote a number, send a text as a number or write an integer as
``2.0``. The value survives, so such a line can still be stored. Rejected lines are
few, so they are rewritten in Python; decoding them is the same work as ever.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.decode import KEY, WireSpec, decode_split

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_WHITE_SPACE = " \t\n\v\f\r"
#: Larger integers are out of every range, so their digits needn't be written out.
_MOST_DIGITS = 40


class _Written(str):
    """A number as its line spells it."""


def _whole(number: str) -> str:
    """A whole number without fraction and exponent; any other as it is."""
    value = Decimal(number)
    if value and value.adjusted() >= _MOST_DIGITS:
        return "-" * (value < 0) + "9" * _MOST_DIGITS
    if value and value.adjusted() < 0 or value != value.to_integral_value():
        return number
    return str(int(value))


def _as_json(value) -> str:
    if isinstance(value, _Written):
        return value
    # Lists and objects are wrong in any field, whatever they hold.
    return json.dumps(type(value)() if isinstance(value, (dict, list)) else value)


def mended_line(line: str, text: tuple[str, ...], integers: tuple[str, ...], money: tuple[str, ...]) -> str:
    """The line's wire fields as one JSON object, those of a wrong type mended where their value survives."""
    sent = json.loads(line, parse_int=_Written, parse_float=_Written)
    fields = {name: sent[name] for name in (*text, *integers, *money) if name in sent}
    for name, value in fields.items():
        if name in text:
            fields[name] = str(value) if isinstance(value, _Written) else value
            continue
        if isinstance(value, str) and not isinstance(value, _Written):
            spelled = value.strip(_WHITE_SPACE)
            value = _Written(spelled) if _NUMBER.fullmatch(spelled) else value
        if name in integers and isinstance(value, _Written):
            value = _Written(_whole(value))
        fields[name] = value
    return "{" + ", ".join(f"{json.dumps(name)}: {_as_json(value)}" for name, value in fields.items()) + "}"


def _mended(line: Column, spec: WireSpec) -> Column:
    text, integers, money = spec.text, tuple(spec.ints), spec.money

    @F.pandas_udf("string")
    def mend(lines: pd.Series) -> pd.Series:
        return lines.map(lambda x: None if x is None else mended_line(x, text, integers, money)).astype(object)

    return mend(line)


def decode_again(rejects: DataFrame, spec: WireSpec) -> DataFrame:
    """Rejected lines decoded once more, as ``decode_lines`` returns them, with wrong types mended.

    Lines rejected for other reasons are decoded as they are, and so are rejected again.
    """
    wrong = rejects.where("reject_reason = 'wrong_type'").withColumn("mended", _mended(F.col("line"), spec))
    other = rejects.where("reject_reason <> 'wrong_type'").withColumn("mended", F.col("line"))
    lines = wrong.unionByName(other).select(*KEY, "sent_at", F.col("mended").alias("line"), F.lit(False).alias("is_blank"))
    return decode_split(lines, spec)

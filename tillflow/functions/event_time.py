"""Lenient reading of the event-time text producers put on the wire.

Accepted spellings, with surrounding white space (space, tab, LF, VT, FF, CR) ignored:

* ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` between date and time, an
  optional fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset;
* 9 or 10 digit epoch seconds;
* ``dd/MM/yyyy HH:mm:ss`` and ``dd.MM.yyyy HH:mm:ss``;
* ``yyyyMMddHHmmss``.

Times without a zone are UTC, offsets are converted to UTC and fractions are
truncated to the second. Impossible dates or times and any other text give
null. Everything is built from JVM expressions (regular expressions,
substrings and ``try_make_timestamp``) so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted spellings, matched against the text with surrounding white space removed.
YEAR_FIRST = r"^(\d{4})-(\d{2})-(\d{2})([ T])(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
EPOCH = r"^\d{9,10}\z"
DAY_FIRST_SLASH = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
DAY_FIRST_DOT = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"
_ZONE_AT_END = r"(Z|[+-]\d{2}:\d{2})\z"

# Spelling codes, and where each keeps its year, month, day, hour, minute, second.
YEAR_FIRST_FORM, EPOCH_FORM, SLASH_FORM, DOT_FORM, COMPACT_FORM = 1, 2, 3, 4, 5
_POSITIONS = {
    YEAR_FIRST_FORM: (1, 6, 9, 12, 15, 18),
    SLASH_FORM: (7, 4, 1, 12, 15, 18),
    DOT_FORM: (7, 4, 1, 12, 15, 18),
    COMPACT_FORM: (1, 5, 7, 9, 11, 13),
}


# White space removed around the text: space, tab, LF, VT, FF and CR.
_WHITE_SPACE = " \t\n\u000b\f\r"


def _strip(text: Column) -> Column:
    return F.trim(text, F.lit(_WHITE_SPACE))


def spelling_form(stripped: Column) -> Column:
    """Which accepted spelling the stripped text has (a code), or null."""
    return (
        F.when(stripped.rlike(YEAR_FIRST), F.lit(YEAR_FIRST_FORM))
        .when(stripped.rlike(EPOCH), F.lit(EPOCH_FORM))
        .when(stripped.rlike(DAY_FIRST_SLASH), F.lit(SLASH_FORM))
        .when(stripped.rlike(DAY_FIRST_DOT), F.lit(DOT_FORM))
        .when(stripped.rlike(COMPACT), F.lit(COMPACT_FORM))
    )


def _field(stripped: Column, form: Column, i: int) -> Column:
    width = 4 if i == 0 else 2
    out = None
    for code, pos in _POSITIONS.items():
        part = F.substring(stripped, pos[i], width).try_cast("int")
        out = F.when(form == code, part) if out is None else out.when(form == code, part)
    return out


def _zone_offset(stripped: Column, form: Column) -> Column:
    """Seconds east of UTC of a year-first text's zone; 0 without one, null if invalid."""
    zone = F.when(
        (form == YEAR_FIRST_FORM) & (F.length(stripped) > 19), F.regexp_extract(stripped, _ZONE_AT_END, 1)
    ).otherwise(F.lit(""))
    zh = F.substring(zone, 2, 2).try_cast("int")
    zm = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(zone.isin("", "Z"), F.lit(0)).when((zh <= 23) & (zm <= 59), sign * (zh * 3600 + zm * 60))


def _utc(y: Column, mo: Column, d: Column, h: Column, mi: Column, sec: Column) -> Column:
    return F.when((y >= 1) & (sec <= 59), F.try_make_timestamp(y, mo, d, h, mi, sec, F.lit("UTC")))


def with_event_time(df: DataFrame, text: str, out: str, form_out: str | None = None) -> DataFrame:
    """``df`` plus column ``out``: the parsed UTC time of text column ``text``.

    The work is laid out in successive projections (strip, classify, cut the
    fields, build the time) so each step runs once per row; a single nested
    expression would recompute the shared steps inside every branch. With
    ``form_out`` the spelling code is kept as well.
    """
    cols = df.columns
    s = df.select("*", _strip(F.col(text)).alias("_ets"))
    s = s.select("*", spelling_form(F.col("_ets")).alias("_etf"))
    st, form = F.col("_ets"), F.col("_etf")
    names = ["_ety", "_etmo", "_etd", "_eth", "_etmi", "_etsec"]
    s = s.select(
        "*",
        *[_field(st, form, i).alias(n) for i, n in enumerate(names)],
        _zone_offset(st, form).alias("_etz"),
    )
    local = _utc(*[F.col(n) for n in names])
    parsed = F.when(form == EPOCH_FORM, F.timestamp_seconds(st.try_cast("bigint"))).when(
        form.isNotNull(), F.timestamp_seconds(F.unix_seconds(local) - F.col("_etz"))
    )
    keep = [F.col("_etf").alias(form_out)] if form_out else []
    return s.select(*cols, parsed.alias(out), *keep)


def parse_event_time(text: Column) -> Column:
    """Event-time text to a UTC ``timestamp``, null when no accepted spelling fits.

    A single-expression form of ``with_event_time`` for small inputs; jobs over
    many rows use ``with_event_time``.
    """
    st = _strip(text)
    form = spelling_form(st)
    local = _utc(*[_field(st, form, i) for i in range(6)])
    return F.when(form == EPOCH_FORM, F.timestamp_seconds(st.try_cast("bigint"))).when(
        form.isNotNull(), F.timestamp_seconds(F.unix_seconds(local) - _zone_offset(st, form))
    )


def event_time_spelling(text: Column, form: Column, parsed: Column) -> Column:
    """The spelling name of a parsed event time, or ``unparsed``."""
    st = _strip(text)
    return (
        F.when(parsed.isNull(), F.lit("unparsed"))
        .when(form == EPOCH_FORM, F.lit("epoch"))
        .when(form == COMPACT_FORM, F.lit("compact"))
        .when(form == SLASH_FORM, F.lit("day_first_slash"))
        .when(form == DOT_FORM, F.lit("day_first_dot"))
        .when(F.regexp_extract(st, YEAR_FIRST, 9) != "", F.lit("zoned"))
        .when(F.regexp_extract(st, YEAR_FIRST, 8) != "", F.lit("fraction"))
        .when(F.regexp_extract(st, YEAR_FIRST, 4) == "T", F.lit("iso_t"))
        .otherwise(F.lit("plain"))
    )


def month_key(ts: Column) -> Column:
    """``yyyyMM`` as an int, the partition key of the stored tables."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def timestamp_literal(value) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    return F.lit(value).cast("timestamp")

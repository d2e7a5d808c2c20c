"""Batch jobs over the raw topic tables: decode, reject, normalise, feed quality.

Every job takes the Spark session and the folder holding the input tables
(``sales_messages``, ``warehouse_messages``, ``products``, ``offset_commits``,
as ``<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import session
from tillflow.functions.event_time import event_time_spelling
from tillflow.functions import money
from tillflow.operators import decode as D
from tillflow.operators import quality as Q
from tillflow.operators.aggregates import month_counts
from tillflow.operators.movements import classify_movements
from tillflow.operators.normalize import normalize_sales as _normalize_sales
from tillflow.operators.normalize import normalize_stock_movements as _normalize_movements
from tillflow.schemas import (
    MOVEMENT_WIRE_FIELDS,
    MOVEMENTS_TABLE,
    SALE_WIRE_FIELDS,
    SALES_TABLE,
    SALES_TOPIC,
    WAREHOUSE_TOPIC,
)
from tillflow.sources.messages import read_messages, table_path

Clock = dt.datetime | str | None


def sales_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_messages(spark, table_path(tables_dir, "sales_messages"))


def warehouse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_messages(spark, table_path(tables_dir, "warehouse_messages"))


def sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_sale_lines(sales_messages(spark, tables_dir))


def movement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_movement_lines(warehouse_messages(spark, tables_dir))


def stored_sales(spark: SparkSession, tables_dir: str, clock: Clock = None) -> DataFrame:
    """The rows the sales table holds once the whole topic is ingested."""
    return _normalize_sales(sale_lines(spark, tables_dir), clock)


def stored_movements(spark: SparkSession, tables_dir: str, clock: Clock = None) -> DataFrame:
    """The rows the stock movements table holds once the whole topic is ingested."""
    return _normalize_movements(movement_lines(spark, tables_dir), clock)


def decode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines as typed wire rows, accepted or rejected with a reason."""
    return D.decode_sales(sales_messages(spark, tables_dir))


def decode_stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement lines as typed wire rows, accepted or rejected with a reason."""
    return D.decode_stock_movements(warehouse_messages(spark, tables_dir))


def split_sales_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines that cannot be stored, with the raw line and the reason."""
    return D.rejects(sale_lines(spark, tables_dir))


def split_movement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement lines that cannot be stored, with the raw line and the reason."""
    return D.rejects(movement_lines(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per topic and outcome: accepted, blank, null_value or a reject reason."""
    sm = sales_messages(spark, tables_dir)
    wm = warehouse_messages(spark, tables_dir)
    return D.outcome_counts(sm, D.decode_sale_lines(sm), SALES_TOPIC).unionByName(
        D.outcome_counts(wm, D.decode_movement_lines(wm), WAREHOUSE_TOPIC)
    )


def _object_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank JSON-object lines of both topics with their event time."""
    cols = [*D.KEY, "sent_at", "event_time_text", "event_time_ts", "event_time_form"]
    sales = sale_lines(spark, tables_dir).where("is_object").select(F.lit(SALES_TOPIC).alias("topic"), *cols)
    moves = movement_lines(spark, tables_dir).where("is_object").select(
        F.lit(WAREHOUSE_TOPIC).alias("topic"), *cols
    )
    return sales.unionByName(moves)


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event time of every JSON-object line read leniently, null when unparseable."""
    return _object_lines(spark, tables_dir).select(
        "topic", *D.KEY, "event_time_text", F.col("event_time_ts").alias("event_time")
    )


def event_time_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per topic and event-time spelling, to watch producers drift."""
    lines = _object_lines(spark, tables_dir)
    spelled = lines.select(
        "topic",
        event_time_spelling(F.col("event_time_text"), F.col("event_time_form"), F.col("event_time_ts")).alias(
            "spelling"
        ),
    )
    return spelled.groupBy("topic", "spelling").agg(F.count(F.lit(1)).alias("lines"))


def to_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three money fields of every sale object line, truncated to decimal(9,2)."""
    lines = sale_lines(spark, tables_dir).where("is_object")
    return lines.select(*D.KEY, *[money.to_money(F.col(f"sent_{f}")).alias(f) for f in ("price", "discount", "total")])


def normalize_sales(spark: SparkSession, tables_dir: str, clock: Clock = None) -> DataFrame:
    """Accepted sale lines mapped to the stored sales schema."""
    return stored_sales(spark, tables_dir, clock)


def normalize_stock_movements(spark: SparkSession, tables_dir: str, clock: Clock = None) -> DataFrame:
    """Accepted movement lines mapped to the stored stock movements schema."""
    return stored_movements(spark, tables_dir, clock)


def require_price(spark: SparkSession, tables_dir: str, fill_defaults: bool = False, clock: Clock = None) -> DataFrame:
    """Strict mode: only the sales whose line carried a non-null price."""
    return _normalize_sales(sale_lines(spark, tables_dir), clock, fill_defaults=fill_defaults)


def classify_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted movement labelled incoming, outgoing or none."""
    return classify_movements(movement_lines(spark, tables_dir))


def stamp_processing_time(spark: SparkSession, tables_dir: str, clock: Clock = None) -> DataFrame:
    """Event id, event time and the write time stamped on every stored row."""
    cols = ["event_id", "event_time", "processing_time"]
    sales = stored_sales(spark, tables_dir, clock).select(F.lit(SALES_TABLE).alias("table_name"), *cols)
    moves = stored_movements(spark, tables_dir, clock).select(F.lit(MOVEMENTS_TABLE).alias("table_name"), *cols)
    return sales.unionByName(moves)


def month_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per table and event month, showing where late events land."""
    return month_counts(stored_sales(spark, tables_dir), SALES_TABLE).unionByName(
        month_counts(stored_movements(spark, tables_dir), MOVEMENTS_TABLE)
    )


def _accepted_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["sent_at", F.col("event_time_ts").alias("event_time")]
    sales = sale_lines(spark, tables_dir).where(F.col("outcome") == "accepted")
    moves = movement_lines(spark, tables_dir).where(F.col("outcome") == "accepted")
    return sales.select(F.lit(SALES_TOPIC).alias("topic"), *cols).unionByName(
        moves.select(F.lit(WAREHOUSE_TOPIC).alias("topic"), *cols)
    )


def late_events(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Accepted lines sent more than ``lateness`` after their event time."""
    return Q.late_events(_accepted_times(spark, tables_dir), lateness_seconds)


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of send time minus event time, per topic."""
    return Q.arrival_delay_quantiles(_accepted_times(spark, tables_dir), accuracy)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical payloads sent more than once, with their first copy."""
    return Q.duplicate_payloads(sales_messages(spark, tables_dir), SALES_TOPIC).unionByName(
        Q.duplicate_payloads(warehouse_messages(spark, tables_dir), WAREHOUSE_TOPIC)
    )


def repeated_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored on several lines, and how many distinct versions they have."""
    return Q.repeated_event_ids(stored_sales(spark, tables_dir), SALES_TOPIC).unionByName(
        Q.repeated_event_ids(stored_movements(spark, tables_dir), WAREHOUSE_TOPIC)
    )


def wire_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that producers really send, per topic and JSON type, and the wire fields they leave out."""
    return Q.field_profile(sale_lines(spark, tables_dir), SALES_TOPIC, SALE_WIRE_FIELDS).unionByName(
        Q.field_profile(movement_lines(spark, tables_dir), WAREHOUSE_TOPIC, MOVEMENT_WIRE_FIELDS)
    )


def dedupe_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored sale per event id: the copy that arrived first."""
    rows = _normalize_sales(sale_lines(spark, tables_dir), keep=("sent_at", *D.KEY))
    return Q.first_copy_per_event(rows, ("sent_at", *D.KEY))


# Expected-result SQL (DuckDB dialect): byte-identical payloads sent more than once.
DUPLICATE_MESSAGES_SQL = """
SELECT topic, first_partition, first_offset, copies FROM (
    SELECT 'sales' AS topic,
           min(struct_pack(p := topic_partition, o := msg_offset)).p AS first_partition,
           min(struct_pack(p := topic_partition, o := msg_offset)).o AS first_offset,
           count(*) AS copies
    FROM sales_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
    UNION ALL
    SELECT 'warehouse' AS topic,
           min(struct_pack(p := topic_partition, o := msg_offset)).p,
           min(struct_pack(p := topic_partition, o := msg_offset)).o,
           count(*)
    FROM warehouse_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
)
"""


def _decoded_lines_sql(table: str, text: tuple[str, ...], ints: dict[str, tuple[int, int]], money: tuple[str, ...]) -> str:
    """DuckDB SQL of the accepted lines of one topic, with parsed time and wire values."""
    kind = {f: f"json_type(j, '$.{f}')" for f in (*text, *ints, *money)}
    absent = lambda f: f"({kind[f]} IS NULL OR {kind[f]} = 'NULL')"
    wrong = [f"NOT coalesce({absent(f)} OR {kind[f]} = 'VARCHAR', false)" for f in text]
    wrong += [f"NOT coalesce({absent(f)} OR {kind[f]} IN ('BIGINT', 'UBIGINT'), false)" for f in ints]
    wrong += [f"NOT coalesce({absent(f)} OR {kind[f]} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)" for f in money]
    ranges = [
        f"coalesce({kind[f]} IN ('BIGINT', 'UBIGINT') AND NOT (CAST(json_extract(j, '$.{f}') AS HUGEINT) BETWEEN {lo} AND {hi}), false)"
        for f, (lo, hi) in ints.items()
    ]
    overflow = [
        f"coalesce({kind[f]} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(trunc(CAST(json_extract(j, '$.{f}') AS DOUBLE) * 100)) > 999999999, false)"
        for f in money
    ]
    values = [f"coalesce(json_extract_string(j, '$.{f}'), '') AS {f}" for f in text if f != "event_time"]
    values += [f"coalesce(CAST(json_extract(j, '$.{f}') AS BIGINT), 0) AS {f}" for f in ints]
    values += [
        f"CAST(coalesce(trunc(CAST(json_extract(j, '$.{f}') AS DOUBLE) * 100), 0) / 100 AS DECIMAL(9,2)) AS {f}"
        for f in money
    ]
    body = """
split AS (
    SELECT topic_partition, msg_offset, sent_at,
           unnest(string_split(value, chr(10))) AS line,
           generate_subscripts(string_split(value, chr(10)), 1) AS line_no
    FROM {table} WHERE value IS NOT NULL
),
objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j
    FROM split
    WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')
),
texts AS (
    SELECT *, j IS NOT NULL AS is_object,
           CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
                THEN regexp_replace(json_extract_string(j, '$.event_time'), '^\\s+|\\s+$', '', 'g') END AS t
    FROM objects
),
spelled AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
                THEN substr(t, 1, 10) || ' ' || substr(t, 12, 8)
            WHEN regexp_full_match(t, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              OR regexp_full_match(t, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8)
            WHEN regexp_full_match(t, '\\d{{14}}')
                THEN substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2) || ' '
                     || substr(t, 9, 2) || ':' || substr(t, 11, 2) || ':' || substr(t, 13, 2)
        END AS canon,
        CASE WHEN regexp_full_match(t, '\\d{{4}}-.*[+-]\\d{{2}}:\\d{{2}}') THEN
            (CASE WHEN substr(t, length(t) - 5, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(t, length(t) - 4, 2) AS INTEGER) * 3600 + CAST(substr(t, length(t) - 1, 2) AS INTEGER) * 60)
        ELSE 0 END AS zone_seconds
    FROM texts
),
timed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '\\d{{9,10}}') THEN CAST(t AS BIGINT)
            WHEN canon IS NOT NULL AND substr(canon, 1, 4) >= '0001'
                 AND (zone_seconds = 0 OR (CAST(substr(t, length(t) - 4, 2) AS INTEGER) <= 23
                                         AND CAST(substr(t, length(t) - 1, 2) AS INTEGER) <= 59))
                THEN CAST(epoch(try_strptime(canon, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - zone_seconds
        END AS event_secs
    FROM spelled
),
lines AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'malformed'
            WHEN {wrong} THEN 'wrong_type'
            WHEN {ranges} THEN 'out_of_range'
            {overflow_case}
            WHEN event_secs IS NULL THEN 'bad_time'
        END AS reject_reason
    FROM timed
),
accepted AS (
    SELECT topic_partition, msg_offset, line_no, sent_at, line,
           to_timestamp(event_secs) AS event_time,
           {values}
    FROM lines
    WHERE reject_reason IS NULL
)"""
    return body.format(
        table=table,
        wrong=" OR ".join(wrong),
        ranges=" OR ".join(ranges),
        overflow_case=f"WHEN {' OR '.join(overflow)} THEN 'overflow'" if overflow else "",
        values=", ".join(values),
    )


from tillflow.operators.decode import MOVEMENT_SPEC, SALE_SPEC  # noqa: E402

# Expected-result SQL (DuckDB dialect): common table expressions ending in
# ``accepted``, the stored rows of each topic (without processing_time).
STORED_SALES_SQL_CTE = "WITH " + _decoded_lines_sql(
    "sales_messages", SALE_SPEC.text, SALE_SPEC.ints, SALE_SPEC.money
).lstrip()
STORED_MOVEMENTS_SQL_CTE = "WITH " + _decoded_lines_sql(
    "warehouse_messages", MOVEMENT_SPEC.text, MOVEMENT_SPEC.ints, MOVEMENT_SPEC.money
).lstrip()

# Expected-result SQL (DuckDB dialect): stored rows per table and event month.
MONTH_PARTITION_COUNTS_SQL = (
    "SELECT * FROM ("
    + STORED_SALES_SQL_CTE
    + """
SELECT 'sales' AS table_name,
       CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) AS event_month,
       count(*) AS row_count
FROM accepted GROUP BY 2)
UNION ALL
SELECT * FROM ("""
    + STORED_MOVEMENTS_SQL_CTE
    + """
SELECT 'stock_movements' AS table_name,
       CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) AS event_month,
       count(*) AS row_count
FROM accepted GROUP BY 2)
"""
)


def _wire_select_sql(spec) -> str:
    cols = []
    for f in spec.fields:
        if f in spec.text:
            v = f"coalesce(json_extract_string(j, '$.{f}'), '')"
        elif f in spec.money:
            v = f"coalesce(CAST(json_extract(j, '$.{f}') AS DOUBLE), 0.0)"
        else:
            t = "INTEGER" if spec.schema[f].dataType.simpleString() == "int" else "BIGINT"
            v = f"coalesce(CAST(json_extract(j, '$.{f}') AS {t}), 0)"
        cols.append(f"CASE WHEN reject_reason IS NULL THEN {v} END AS {f}")
    return ", ".join(cols)


def _blank_and_null_sql(table: str, topic: str) -> str:
    return f"""
    SELECT '{topic}' AS topic, 'blank' AS outcome, count(*) AS lines
    FROM (SELECT unnest(string_split(value, chr(10))) AS line FROM {table} WHERE value IS NOT NULL)
    WHERE regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*') HAVING count(*) > 0
    UNION ALL
    SELECT '{topic}', 'null_value', count(*) FROM {table} WHERE value IS NULL HAVING count(*) > 0"""


DECODE_SALES_SQL = STORED_SALES_SQL_CTE + f"""
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no, reject_reason, {_wire_select_sql(SALE_SPEC)}
FROM lines
"""

DECODE_STOCK_MOVEMENTS_SQL = STORED_MOVEMENTS_SQL_CTE + f"""
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no, reject_reason, {_wire_select_sql(MOVEMENT_SPEC)}
FROM lines
"""

SPLIT_SALES_REJECTS_SQL = STORED_SALES_SQL_CTE + """
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no, sent_at, line, reject_reason
FROM lines WHERE reject_reason IS NOT NULL
"""

SPLIT_MOVEMENT_REJECTS_SQL = STORED_MOVEMENTS_SQL_CTE + """
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no, sent_at, line, reject_reason
FROM lines WHERE reject_reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = (
    "SELECT * FROM ("
    + STORED_SALES_SQL_CTE
    + " SELECT 'sales' AS topic, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS lines FROM lines GROUP BY 2)"
    + " UNION ALL SELECT * FROM ("
    + STORED_MOVEMENTS_SQL_CTE
    + " SELECT 'warehouse' AS topic, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS lines FROM lines GROUP BY 2)"
    + " UNION ALL"
    + _blank_and_null_sql("sales_messages", "sales")
    + " UNION ALL"
    + _blank_and_null_sql("warehouse_messages", "warehouse")
)

CLASSIFY_MOVEMENT_SQL = STORED_MOVEMENTS_SQL_CTE + """
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no, movement_type, CAST(quantity AS INTEGER) AS quantity,
       CASE WHEN movement_type = 'supply' THEN 'incoming'
            WHEN movement_type IN ('relocation', 'write_off') THEN 'outgoing'
            ELSE 'none' END AS direction
FROM accepted
"""

_LATE_SELECT = """
SELECT '{topic}' AS topic,
       CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) AS event_month,
       CAST(year(timezone('UTC', sent_at)) * 100 + month(timezone('UTC', sent_at)) AS INTEGER) AS arrival_month,
       count(*) AS late_rows,
       CAST(max(floor((epoch_us(sent_at) - epoch_us(event_time)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM accepted
WHERE epoch_us(sent_at) - epoch_us(event_time) > CAST(3600000000 AS BIGINT)
GROUP BY 2, 3"""

LATE_EVENTS_SQL = (
    "SELECT * FROM (" + STORED_SALES_SQL_CTE + _LATE_SELECT.format(topic="sales") + ")"
    + " UNION ALL SELECT * FROM (" + STORED_MOVEMENTS_SQL_CTE + _LATE_SELECT.format(topic="warehouse") + ")"
)

_OBJECT_TIMES_SELECT = """
SELECT '{topic}' AS topic, topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time_text,
       to_timestamp(event_secs) AS event_time
FROM lines WHERE is_object"""

PARSE_EVENT_TIME_SQL = (
    "SELECT * FROM (" + STORED_SALES_SQL_CTE + _OBJECT_TIMES_SELECT.format(topic="sales") + ")"
    + " UNION ALL SELECT * FROM (" + STORED_MOVEMENTS_SQL_CTE + _OBJECT_TIMES_SELECT.format(topic="warehouse") + ")"
)

_SPELLING_SELECT = r"""
SELECT '{topic}' AS topic,
       CASE WHEN event_secs IS NULL THEN 'unparsed'
            WHEN regexp_full_match(t, '\d{{9,10}}') THEN 'epoch'
            WHEN regexp_full_match(t, '\d{{14}}') THEN 'compact'
            WHEN substr(t, 3, 1) = '/' THEN 'day_first_slash'
            WHEN substr(t, 3, 1) = '.' THEN 'day_first_dot'
            WHEN regexp_full_match(t, '.*(Z|[+-]\d{{2}}:\d{{2}})') THEN 'zoned'
            WHEN length(t) > 19 THEN 'fraction'
            WHEN substr(t, 11, 1) = 'T' THEN 'iso_t'
            ELSE 'plain' END AS spelling,
       count(*) AS lines
FROM lines WHERE is_object GROUP BY 2"""

EVENT_TIME_SPELLINGS_SQL = (
    "SELECT * FROM (" + STORED_SALES_SQL_CTE + _SPELLING_SELECT.format(topic="sales") + ")"
    + " UNION ALL SELECT * FROM (" + STORED_MOVEMENTS_SQL_CTE + _SPELLING_SELECT.format(topic="warehouse") + ")"
)


def _money_sql(f: str) -> str:
    x = f"CAST(json_extract(j, '$.{f}') AS DOUBLE)"
    return (
        f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(trunc({x} * 100)) <= 999999999 "
        f"THEN CAST(trunc({x} * 100) / 100 AS DECIMAL(9,2)) END AS {f}"
    )


TO_MONEY_SQL = STORED_SALES_SQL_CTE + f"""
SELECT topic_partition, msg_offset, CAST(line_no AS INTEGER) AS line_no,
       {_money_sql("price")}, {_money_sql("discount")}, {_money_sql("total")}
FROM lines WHERE is_object
"""

DEDUPE_SALES_SQL = STORED_SALES_SQL_CTE + """
SELECT event_id, event_type, event_time, product_id, product_name, category, quantity, price, discount, total,
       store_id, cashier_id, customer_id,
       CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) AS event_month
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY sent_at, topic_partition, msg_offset, line_no) AS rn
    FROM accepted WHERE event_id <> '')
WHERE rn = 1
"""

STAMP_PROCESSING_TIME_SQL = (
    "SELECT * FROM (" + STORED_SALES_SQL_CTE
    + " SELECT 'sales' AS table_name, event_id, event_time, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS processing_time FROM accepted)"
    + " UNION ALL SELECT * FROM (" + STORED_MOVEMENTS_SQL_CTE
    + " SELECT 'stock_movements' AS table_name, event_id, event_time, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS processing_time FROM accepted)"
)

_REPEATED_SELECT = """
SELECT '{topic}' AS topic, event_id, count(*) AS lines,
       count(DISTINCT ROW({columns})) AS versions
FROM accepted WHERE event_id <> ''
GROUP BY event_id HAVING count(*) >= 2"""

REPEATED_EVENT_IDS_SQL = (
    "SELECT * FROM ("
    + STORED_SALES_SQL_CTE
    + _REPEATED_SELECT.format(
        topic="sales",
        columns="event_type, event_time, product_id, product_name, category, quantity, price, discount, total, "
        "store_id, cashier_id, customer_id",
    )
    + ") UNION ALL SELECT * FROM ("
    + STORED_MOVEMENTS_SQL_CTE
    + _REPEATED_SELECT.format(
        topic="warehouse",
        columns="event_type, event_time, product_id, product_name, category, warehouse, quantity, movement_type, "
        "source, responsible",
    )
    + ")"
)

"""Consumer-group jobs over the offset-commit log and the topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import session
from tillflow.operators import offsets as O
from tillflow.schemas import SALES_TOPIC, WAREHOUSE_TOPIC
from tillflow.sources.catalog import read_commits
from tillflow.sources.messages import read_messages, table_path

# Topic name -> message table name.
TOPIC_TABLES = {SALES_TOPIC: "sales_messages", WAREHOUSE_TOPIC: "warehouse_messages"}


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    commits = O.known_topics(read_commits(spark, table_path(tables_dir, "offset_commits")), list(TOPIC_TABLES))
    messages = O.tag_topic(
        {t: read_messages(spark, table_path(tables_dir, name)) for t, name in TOPIC_TABLES.items()}
    )
    return commits, messages


def resume_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the messages from its committed position onward."""
    commits, messages = _inputs(spark, tables_dir)
    return O.resume_from_commits(commits, messages)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind the end of each partition."""
    commits, messages = _inputs(spark, tables_dir)
    return O.consumer_lag(commits, messages)


def commit_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Stretches longer than the threshold without a commit."""
    session.configure(spark)
    return O.commit_gaps(read_commits(spark, table_path(tables_dir, "offset_commits")), threshold_seconds)


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backward."""
    session.configure(spark)
    return O.offset_rewinds(read_commits(spark, table_path(tables_dir, "offset_commits")))


# Expected-result SQL (DuckDB dialect, input tables registered as views under their
# names) stating what the consumer-group jobs return.
_COMMITS_CTE = """
WITH c AS (
    SELECT * FROM offset_commits WHERE topic IN ('sales', 'warehouse')
),
pos AS (
    SELECT group_name, topic, topic_partition, committed_offset, commit_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_name, topic, topic_partition
            ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM c)
    WHERE rn = 1
),
msgs AS (
    SELECT 'sales' AS topic, topic_partition, msg_offset, sent_at, value FROM sales_messages
    UNION ALL
    SELECT 'warehouse' AS topic, topic_partition, msg_offset, sent_at, value FROM warehouse_messages
)
"""

RESUME_FROM_COMMITS_SQL = _COMMITS_CTE + """
SELECT g.group_name, m.topic, m.topic_partition, m.msg_offset, m.sent_at, m.value
FROM (SELECT DISTINCT group_name, topic FROM c) g
JOIN msgs m ON m.topic = g.topic
LEFT JOIN pos p
  ON p.group_name = g.group_name AND p.topic = m.topic AND p.topic_partition = m.topic_partition
WHERE p.committed_offset IS NULL OR m.msg_offset >= p.committed_offset
"""

CONSUMER_LAG_SQL = _COMMITS_CTE + """,
ends AS (SELECT topic, topic_partition, max(msg_offset) + 1 AS end_offset FROM msgs GROUP BY topic, topic_partition),
keys AS (
    SELECT g.group_name, g.topic, e.topic_partition
    FROM (SELECT DISTINCT group_name, topic FROM c) g JOIN ends e ON e.topic = g.topic
    UNION
    SELECT group_name, topic, topic_partition FROM c
)
SELECT k.group_name, k.topic, k.topic_partition,
       p.committed_offset, p.commit_time AS last_commit_time,
       CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       CAST(coalesce(e.end_offset, 0) - coalesce(p.committed_offset, 0) AS BIGINT) AS lag
FROM keys k
LEFT JOIN pos p USING (group_name, topic, topic_partition)
LEFT JOIN ends e USING (topic, topic_partition)
"""

_PAIRS_CTE = """
WITH ordered AS (
    SELECT group_name, topic, topic_partition, committed_offset, commit_time,
           lag(commit_time) OVER w AS prev_time,
           lag(committed_offset) OVER w AS prev_offset
    FROM offset_commits
    WINDOW w AS (PARTITION BY group_name, topic, topic_partition ORDER BY commit_time, committed_offset)
)
"""

COMMIT_GAPS_SQL = _PAIRS_CTE + """
SELECT group_name, topic, topic_partition,
       prev_time AS gap_start, commit_time AS gap_end,
       CAST(floor((epoch_us(commit_time) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS gap_seconds,
       prev_offset AS offset_before, committed_offset AS offset_after
FROM ordered
WHERE prev_time IS NOT NULL AND epoch_us(commit_time) - epoch_us(prev_time) > CAST(86400000000 AS BIGINT)
"""

OFFSET_REWINDS_SQL = _PAIRS_CTE + """
SELECT group_name, topic, topic_partition, commit_time,
       prev_offset AS from_offset, committed_offset AS to_offset,
       prev_offset - committed_offset AS replayed
FROM ordered
WHERE prev_offset IS NOT NULL AND committed_offset < prev_offset
"""

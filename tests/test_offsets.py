import datetime as dt
import itertools

import duckdb

from tillflow.operators import offsets as O
from tillflow.plans import consumers
from tillflow.schemas import COMMITS_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def t(day, hour, minute=0, second=0):
    return dt.datetime(2026, 10, day, hour, minute, second, tzinfo=UTC)


# A made-up commit log: a repeat, a rewind, a pause of two days, a tie in time.
COMMITS = [
    ("loader", "sales", 0, 10, t(1, 10)),
    ("loader", "sales", 0, 10, t(1, 10, 0, 5)),
    ("loader", "sales", 0, 25, t(1, 23, 59, 59)),
    ("loader", "sales", 0, 20, t(2, 0, 0, 1)),
    ("loader", "sales", 0, 40, t(4, 12)),
    ("loader", "sales", 0, 45, t(4, 12)),
    ("loader", "sales", 1, 5, t(1, 9)),
    ("reader", "sales", 0, 3, t(1, 9)),
    ("loader", "other", 0, 1, t(1, 9)),
]


def _commits(spark):
    return spark.createDataFrame(COMMITS, COMMITS_SCHEMA)


def _messages(spark):
    rows = [(p, o, t(1, 0), f"m{p}-{o}") for p in (0, 1, 2) for o in range(50)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return O.tag_topic({"sales": msgs})


def _ordered(key):
    rows = sorted((c for c in COMMITS if c[:3] == key), key=lambda c: (c[4], c[3]))
    return rows


def test_gaps_and_rewinds(spark):
    gaps = O.commit_gaps(_commits(spark)).collect()
    assert [(g.topic_partition, g.offset_before, g.offset_after, g.gap_seconds) for g in gaps] == [
        (0, 20, 40, 2 * 86400 + 12 * 3600 - 1)
    ]
    rewinds = O.offset_rewinds(_commits(spark)).collect()
    assert [(r.from_offset, r.to_offset, r.replayed) for r in rewinds] == [(25, 20, 5)]


def test_resume_points_and_lag(spark):
    commits = O.known_topics(_commits(spark), ["sales", "warehouse"])
    resumed = O.resume_from_commits(commits, _messages(spark))
    counts = {(r.group_name, r.topic_partition): r["count"] for r in resumed.groupBy("group_name", "topic_partition").count().collect()}
    assert counts == {("loader", 0): 5, ("loader", 1): 45, ("loader", 2): 50, ("reader", 0): 47, ("reader", 1): 50, ("reader", 2): 50}
    lag = {(r.group_name, r.topic_partition): (r.committed_offset, r.end_offset, r.lag) for r in O.consumer_lag(commits, _messages(spark)).collect()}
    assert lag[("loader", 0)] == (45, 50, 5)
    assert lag[("reader", 2)] == (None, 50, 50)


def test_resume_from_commits_matches_brute_force(spark, sf0001):
    got = consumers.resume_from_commits(spark, sf0001)
    got_keys = sorted((r.group_name, r.topic, r.topic_partition, r.msg_offset) for r in got.collect())
    con = duckdb.connect()
    commits = con.sql(f"select * from '{sf0001}/offset_commits.parquet'").fetchall()
    msgs = {
        "sales": con.sql(f"select topic_partition, msg_offset from '{sf0001}/sales_messages.parquet'").fetchall(),
        "warehouse": con.sql(f"select topic_partition, msg_offset from '{sf0001}/warehouse_messages.parquet'").fetchall(),
    }
    latest = {}
    for g, topic, p, off, ts in commits:
        if topic in msgs:
            k = (g, topic, p)
            if k not in latest or (ts, off) > latest[k]:  # commit time, then larger offset
                latest[k] = (ts, off)
    expected = []
    for g, topic in sorted({(c[0], c[1]) for c in commits if c[1] in msgs}):
        for p, off in msgs[topic]:
            pos = latest.get((g, topic, p))
            if pos is None or off >= pos[1]:
                expected.append((g, topic, p, off))
    assert got_keys == sorted(expected)

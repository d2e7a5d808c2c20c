"""Deal documents to shards of equal size, keeping linked documents together.

Documents with the same link are neighbours. They start in hash-random shards.
In every round, the documents of a link want to move to the shard with room that
holds most of them, or to any with room if there is none. Quotas for each pair of
shards, found from the sums of all wishes, let through no more moves than every
shard can take. What a link has in one shard moves as one row with its number of
documents, so a link that holds a third of the corpus costs no more than any other.

Unlinked documents come last and fill every shard up to its exact size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.numbering import number_rows
from tillflow.llm.staging import stage

#: A shard with less room than this share of its size takes no more links.
FULL = 0.03
#: Propagation ends when fewer documents move than this share of a shard.
SETTLED = 0.001
#: What a link has in one shard is split between shards if it exceeds this share of a shard.
SPLIT = 0.02


def _lot(*values: Column | str) -> Column:
    """A number from 0 to 1 drawn by the values' hash."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def accepted_shares(wishes: dict[tuple[int, int], int], load: list[int], capacity: float) -> dict[tuple[int, int], float]:
    """The share of each wish (from, to) that may move so that no shard ends above its capacity, or above its load now."""
    shares = dict.fromkeys(wishes, 1.0)
    for _ in range(200):
        settled = True
        for shard, now in enumerate(load):
            arriving = sum(n * shares[move] for move, n in wishes.items() if move[1] == shard)
            leaving = sum(n * shares[move] for move, n in wishes.items() if move[0] == shard)
            excess = now + arriving - leaving - max(capacity, now)
            if arriving and excess > 0.001 * capacity:
                settled = False
                for move in wishes:
                    if move[1] == shard:
                        shares[move] *= max(0.0, 1 - excess / arriving)
        if settled:
            return shares
    return dict.fromkeys(wishes, 0.0)


def propagate_links(linked: DataFrame, shards: int, capacity: float, rounds: int) -> DataFrame:
    """Where the documents of each link belong: link, shard and n, from such a table (n documents of a link in a shard)."""
    size = F.col("n")
    for turn in range(rounds):
        linked = stage(linked, "link-shards")
        load = [0] * shards
        for row in linked.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            load[row["shard"]] = row["n"]
        has_room = [shard for shard, n in enumerate(load) if n < capacity * (1 - FULL)]
        rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        of_link = Window.partitionBy("link")
        best = F.max(F.when(F.col("shard").isin(has_room), rank)).over(of_link)
        wanting = linked.withColumns({"best": best, "torn": F.count("*").over(of_link) > 1})
        pick = F.pmod(F.xxhash64(F.lit(turn), "link"), F.lit(max(1, len(has_room)))).cast("int")
        any_room = F.get(F.array(*map(F.lit, has_room)).cast("array<int>"), pick)
        # A part that fills a shard by itself stays unless most of its link is elsewhere.
        to = F.when(size > capacity * SPLIT, F.when(F.col("best") > rank, F.col("best.shard")))
        to = to.otherwise(F.coalesce("best.shard", any_room))
        wanting = wanting.withColumn("to", F.when(F.col("torn") & (to != F.col("shard")), to))
        wishes = wanting.where("to is not null").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()
        shares = accepted_shares({(r["shard"], r["to"]): r["n"] for r in wishes}, load, capacity)
        if sum(r["n"] * shares[r["shard"], r["to"]] for r in wishes) < capacity * SETTLED:
            break
        by_move = F.array(*[F.lit(shares.get((i // shards, i % shards), 0.0)) for i in range(shards * shards)])
        share = F.coalesce(F.get(by_move, F.col("shard") * shards + F.col("to")), F.lit(0.0))
        whole = F.when(_lot(F.lit(turn), "link") < share, size).otherwise(0)
        moving = F.when(size > capacity * SPLIT, F.floor(size * share)).otherwise(whole).cast("long")
        moved = F.struct(F.col("to").alias("shard"), F.col("moving").alias("n"))
        stayed = F.struct("shard", (size - F.col("moving")).alias("n"))
        after = wanting.withColumn("moving", moving).select("link", F.inline(F.array(moved, stayed)))
        linked = after.where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n"))
    return linked


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 12) -> DataFrame:
    """``docs`` with shard, from 0, and slot, the place in it, also from 0 and without gaps.

    Reads ``doc_id`` and ``link``. The numbers of documents in two shards differ by one at most. Documents with an equal
    ``link`` share a shard as far as that allows; those with a null one are unlinked. Repeated rows count as often as
    they occur. Columns named like an added one are replaced; an empty table gives an empty result. Reruns agree.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = stage(docs.select(F.struct(*columns).alias("row"), "doc_id", "link"), "documents-to-shard")
    total = rows.count()
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(shards)).cast("int")
    spread = rows.where("link is not null").groupBy("link", start.alias("shard")).agg(F.count("*").alias("n"))
    several = F.sum("n").over(Window.partitionBy("link")) > 1
    settled = propagate_links(spread.withColumn("several", several).where("several").drop("several"), shards, total / shards, rounds)
    by_size = Window.partitionBy("link").orderBy(F.desc("n"), "shard")
    upto = F.sum("n").over(by_size) / F.sum("n").over(Window.partitionBy("link"))
    homes = settled.select("link", F.struct(upto.alias("upto"), "shard").alias("home")).groupBy("link")
    homes = stage(homes.agg(F.sort_array(F.collect_list("home")).alias("homes")), "link-homes")
    lot = _lot(F.lit(2), "doc_id")
    home = F.coalesce(F.filter("homes", lambda x: x["upto"] > lot)[0]["shard"], F.element_at("homes", -1)["shard"])
    placed = rows.join(homes, "link", "left").select("row", "doc_id", "link", F.coalesce(home, F.lit(shards)).alias("home"))
    numbered = number_rows(placed, "home", ["link", "doc_id"])
    return _filled(numbered, sizes).select(*[F.col("row")[c].alias(c) for c in columns], "shard", "slot")


def _filled(numbered: DataFrame, sizes: list[int]) -> DataFrame:
    """Documents beyond their home's size, and those without a home, fill the shards that have room, in turn."""
    shards, homed = len(sizes), [0] * (len(sizes) + 1)
    for row in numbered.groupBy("home").agg(F.max("group_rows").alias("n")).collect():
        homed[row["home"]] = row["n"]
    kept = [min(n, size) for n, size in zip(homed, sizes)] + [0]
    # All documents that are left stand in one queue; each shard takes a stretch of it.
    queue = [0, *accumulate(n - k for n, k in zip(homed, kept))]
    taken = [0, *accumulate(size - k for size, k in zip(sizes, kept))]

    def at(values: list[int], index: Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)

    home, position = F.col("home"), F.col("position")
    stays = position < at(kept, home)
    waiting = numbered.withColumn("place", F.when(~stays, at(queue, home) + position - at(kept, home)))
    ends = F.array(*[F.lit(end).cast("long") for end in taken[1:]])
    to = F.size(F.filter(ends, lambda end: end <= F.col("place")))
    filled = waiting.withColumn("shard", F.when(stays, home).otherwise(to).cast("int"))
    slot = F.when(stays, position).otherwise(at(kept, F.col("shard")) + F.col("place") - at(taken, F.col("shard")))
    return filled.withColumn("slot", slot.cast("long"))

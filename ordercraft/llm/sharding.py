"""Near-equal corpus shards that never split a group of equal texts.

Groups of equal texts are ordered by a 64-bit hash of the text.  Shards are
contiguous ranges of that order, chosen so that the largest shard is as small as
it can be: a binary search finds the smallest capacity for which filling shards
greedily needs no more than the allowed number.  A document's shard then follows
from comparing its hash with the few cut points, so texts are never shuffled.

The group sizes are far too many for the driver, which therefore works on ranges
of hashes that share their leading bits.  Whenever the greedy check would cut
inside a range of several groups, that range is split by eight more bits with
another aggregation, until every cut that the search tries falls between single
groups.  The result equals a search over all groups.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .numbering import number_within, stored

FIRST_BITS = 12
MORE_BITS = 8


class _Ranges:
    """Hash ranges in order: (first hash, leading bits, size, one group only)."""

    def __init__(self, ranges: list[tuple[int, int, int, bool]]):
        self.ranges = sorted(ranges)
        self.ends = list(accumulate((r[2] for r in self.ranges), initial=0))

    def farthest(self, start: int, capacity: int) -> int:
        """The range before which a shard starting at ``start`` must end."""
        return bisect_right(self.ends, self.ends[start] + capacity) - 1

    def fits(self, start: int, shards: int, capacity: int, unclear: set[int]) -> bool:
        """Whether greedy filling needs at most ``shards``; notes ranges cut unresolved."""
        last = len(self.ranges)
        for _ in range(shards):
            start = self.farthest(start, capacity)
            if start == last:
                return True
            if not self.ranges[start][3]:
                unclear.add(start)
        return False

    def smallest_capacity(self, shards: int) -> tuple[int, set[int]]:
        total, unclear = self.ends[-1], set()
        low, high = math.ceil(total / shards), total
        while low < high:
            middle = (low + high) // 2
            if self.fits(0, shards, middle, unclear):
                high = middle
            else:
                low = middle + 1
        return low, unclear

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """First hash of shards 1, 2, ...: the most even cuts that keep to the capacity."""
        at, found = 0, []
        for left in range(shards - 1, 0, -1):
            aim = self.ends[at] + (self.ends[-1] - self.ends[at]) // (left + 1)
            near = bisect_right(self.ends, aim) - 1
            most = self.farthest(at, capacity)
            options = sorted({max(near, at), min(near + 1, most), most},
                             key=lambda end: abs(self.ends[end] - aim))
            at = next(end for end in options
                      if end <= most and self.fits(end, left, capacity, set()))
            found.append(self.ranges[at][0] if at < len(self.ranges) else None)
        return found


def _summarize(rows: DataFrame, bits: int, parents: list[int] | None = None,
               parent_bits: int = 0) -> list[tuple[int, int, int, bool]]:
    if parents is not None:
        rows = rows.where(F.shiftright("text_hash", 64 - parent_bits).isin(parents))
    found = (rows.groupBy(F.shiftright("text_hash", 64 - bits).alias("lead"))
             .agg(F.sum("size").alias("size"), F.min("text_hash").alias("least"),
                  F.max("text_hash").alias("most")).collect())
    return [(r["lead"] << (64 - bits), bits, r["size"], r["least"] == r["most"]) for r in found]


def minimax_cuts(rows: DataFrame, shards: int) -> list[int | None]:
    """Cut points over ``text_hash`` that make the largest shard's ``size`` smallest.

    The driver holds a few thousand ranges, plus 256 for each range that a search
    step would cut (at most ``shards`` for each of its about 60 steps).
    """
    ranges = _Ranges(_summarize(rows, FIRST_BITS))
    if not ranges.ranges:
        return [None] * (shards - 1)
    while True:
        capacity, unclear = ranges.smallest_capacity(shards)
        if not unclear:
            return ranges.cuts(shards, capacity)
        bits = min(ranges.ranges[i][1] for i in unclear)
        split = {i for i in unclear if ranges.ranges[i][1] == bits}
        finer = _summarize(rows, min(64, bits + MORE_BITS),
                           [ranges.ranges[i][0] >> (64 - bits) for i in split], bits)
        ranges = _Ranges([r for i, r in enumerate(ranges.ranges) if i not in split] + finer)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near-equal bytes.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A document's size is
    its UTF-8 length plus one.  Null and empty texts form one group of size-one
    documents.  Repeated rows are kept, an empty table gives no rows, and a group
    larger than an even share gets a shard no larger than needed.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (gapless from 0
    in each shard) and grown_shard (always null: shards are cut anew for new data).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "shard-sizes")
    shard = F.lit(0)
    for cut in minimax_cuts(rows, shards):
        if cut is not None:
            shard = shard + (F.col("text_hash") >= F.lit(cut)).cast("int")
    placed = number_within(rows.withColumn("shard", shard), ["shard"],
                           ["doc_id", "text_hash"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard the whole ``documents`` table eight ways."""
    return shard_documents(read_table(spark, root, "documents"))

"""Mix sources so that each contributes its target number of words.

A source takes whole documents, some of them several times.  First come as many full
passes over the source as its target holds.  For the rest of the target, documents are
counted by their exact length.  Every length gives its proportional share, rounded down.
A subset-sum search over the lengths that are left, with as many uses of a length as it
has documents, then finds what fills the last gap exactly, or else as nearly as possible:
a source misses its target by at most half of its longest document.
Which documents of a length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.sequence import dense_index
from ordercraft.sources.tables import read_table

from .numbering import number_within, stored

WEIGHTS = (5, 2, 1)
MOST_USES = 3
WINDOW = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                   most_uses: int = MOST_USES) -> DataFrame:
    """Divide ``share`` of all words among the sources by weight.

    ``sources`` has one row per source with source and source_size.  Ordered by code
    point, nulls last, they take the weights in turn, over and over.  A source's target
    stops at ``most_uses`` times its size; what it cannot take is divided among the
    others.  Adds place (from 0) and target.
    """
    placed = stored(dense_index(sources, [F.col("source").asc_nulls_last()], 0, "place").withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))),
        "mix-sources")
    most = F.col("source_size") * most_uses
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) > most
        taken, others = placed.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total * share - taken) / others if others else level
        if raised <= level:
            break
        level = raised
    return placed.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``.

    ``lengths`` are distinct and positive, and the budget is less than all words.  The
    search covers a gap of at most ``WINDOW`` words or the longest length, whichever is
    more, so its memory does not depend on the number of documents.
    """
    total = int(lengths @ counts)
    if not total:
        return counts * 0
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    gap = budget - int(lengths @ taken)
    for i in np.argsort(-lengths):
        if gap <= WINDOW:
            break
        if lengths[i] <= gap and taken[i] < counts[i]:
            taken[i] += 1
            gap -= int(lengths[i])
    # last_item[s] is the item with which a sum of s was first reached.
    last_item = np.full(2 * gap + 1, -1, np.int64)
    reached = np.zeros(2 * gap + 1, bool)
    reached[0], items = True, []
    for i in np.argsort(lengths):
        left, times = min(int(counts[i] - taken[i]), 2 * gap // int(lengths[i])), 1
        while left and not reached[gap]:
            times = min(times, left)
            size = times * int(lengths[i])
            new = reached[:-size] & ~reached[size:] if size < len(reached) else reached[:0]
            last_item[size:][new] = len(items)
            reached[size:] |= new
            items.append((i, times, size))
            left, times = left - times, 2 * times
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        i, times, size = items[last_item[at]]
        taken[i] += times
        at -= size
    return taken


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    group["extra"] = fill_budget(group["size"].to_numpy(), group["documents"].to_numpy(), int(group["budget"].iloc[0]))
    return group[["origin", "size", "extra"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                most_uses: int = MOST_USES, seed: int = 0) -> DataFrame:
    """Decide how often each document is used so that every source comes near its target.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A document's
    size is its number of words, which ASCII white space separates; null texts have
    none.  A null source is a source.  Repeated rows are separate documents, an empty
    table gives no rows, and equal inputs give equal results.  Texts stay where they
    are read: only ids and sizes are shuffled.  A source's lengths are planned in one
    task; W words have less than the square root of 2 W distinct lengths.

    Returns doc_id, source, size, source_size, target (the source's, in words) and taken
    (words used: the size times the number of uses).
    """
    sizes = stored(docs.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("seeded")), "mix-sizes")
    lengths = stored(sizes.groupBy("source", "origin", "size").agg(F.count(F.lit(1)).alias("documents")), "mix-lengths")
    sources = source_targets(lengths.groupBy("source", "origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, share, most_uses)
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    planned = (lengths.drop("source").join(sources.drop("source", "place", "weight"), "origin")
               .withColumn("passes", passes).withColumn("budget", words - F.col("passes") * F.col("source_size")))
    extra = planned.where("size > 0").groupBy("origin").applyInPandas(_fill, "origin string, size long, extra long")
    about = planned.drop("documents", "budget").join(extra, ["origin", "size"], "left")
    numbered = number_within(sizes, ["origin", "size"], ["seeded", "doc_id"], "number", about=about)
    uses = F.col("passes") + (F.col("number") < F.coalesce("extra", F.lit(0))).cast("long")
    return numbered.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * uses).alias("taken"))


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix the whole ``documents`` table."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

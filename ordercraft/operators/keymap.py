"""Sequential key renames, resolved in parallel per independent component.

A change (old_key -> new_key) applies only if old_key is currently a key and
new_key is not, in change_id order, and may rename a key made by an earlier
change.  Changes only interact through keys they share, so the change graph
(keys as nodes, changes as edges) is split into connected components with
label propagation; each component is then replayed in order on its own, with
the initial presence of its keys taken from the table by a semi-join.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

RESOLVED_SCHEMA = "table_name string, original_key bigint, final_key bigint, hops int"


def key_components(changes: DataFrame) -> DataFrame:
    """(table_name, key, label): the smallest key of each key's component."""
    shared_dir(changes.sparkSession)
    edges = changes.select("table_name", F.col("old_key").alias("a"), F.col("new_key").alias("b"))
    edges = edges.unionByName(edges.select("table_name", F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.distinct().checkpoint(eager=True)
    labels = (edges.select("table_name", F.col("a").alias("key")).distinct()
              .withColumn("label", F.col("key")).checkpoint(eager=True))
    while True:
        # neighbour minimum
        hop = (edges.join(labels.withColumnRenamed("key", "a"), ["table_name", "a"])
               .select("table_name", F.col("b").alias("key"), "label"))
        step = labels.unionByName(hop).groupBy("table_name", "key").agg(F.min("label").alias("label"))
        # pointer jumping: adopt the label of one's label
        lbl = step.select("table_name", F.col("key").alias("label"), F.col("label").alias("_ll"))
        step = (step.join(lbl, ["table_name", "label"], "left")
                .select("table_name", "key", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        step = step.checkpoint(eager=True)
        moved = (step.join(labels.withColumnRenamed("label", "_old"), ["table_name", "key"])
                 .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = step
        if moved == 0:
            return labels


def resolve_key_changes(changes: DataFrame, key_sets: dict[str, DataFrame]) -> DataFrame:
    """Final key of every key renamed by the changes, with the number of hops.

    ``key_sets`` maps table_name to a DataFrame with one column ``key``
    holding that table's current keys.
    """
    labels = key_components(changes)
    # stream each table's keys against the (small) set of keys the changes name
    present = reduce(DataFrame.unionByName, [
        keys.select("key").join(labels.filter(F.col("table_name") == t).select("key"),
                                "key", "left_semi").distinct()
        .select(F.lit(t).alias("table_name"), "key")
        for t, keys in key_sets.items()]).withColumn("present", F.lit(True))
    nodes = (labels.join(present, ["table_name", "key"], "left")
             .select("table_name", "label", F.lit("key").alias("kind"),
                     F.lit(None).cast("bigint").alias("change_id"),
                     F.lit(None).cast("bigint").alias("old_key"),
                     F.lit(None).cast("bigint").alias("new_key"), "key",
                     F.coalesce("present", F.lit(False)).alias("present")))
    moves = (changes.join(labels.withColumnRenamed("key", "old_key"), ["table_name", "old_key"])
             .select("table_name", "label", F.lit("change").alias("kind"), "change_id", "old_key",
                     "new_key", F.lit(None).cast("bigint").alias("key"),
                     F.lit(None).cast("boolean").alias("present")))

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf[pdf["kind"] == "key"]
        live = set(keys.loc[keys["present"].astype(bool), "key"].astype("int64"))
        steps = pdf[pdf["kind"] == "change"].sort_values("change_id")
        origin, hops = {}, {}
        for old, new in zip(steps["old_key"].astype("int64"), steps["new_key"].astype("int64")):
            if old in live and new not in live:
                live.discard(old)
                live.add(new)
                origin[new] = origin.pop(old, old)
                hops[new] = hops.pop(old, 0) + 1
        table = pdf["table_name"].iloc[0]
        out = [(table, o, k, hops[k]) for k, o in origin.items() if o != k]
        return pd.DataFrame(out, columns=["table_name", "original_key", "final_key", "hops"])

    return (nodes.unionByName(moves).groupBy("table_name", "label")
            .applyInPandas(replay, RESOLVED_SCHEMA))


def apply_key_map(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Rewrite ``col`` through ``mapping`` (original_key -> final_key); others unchanged."""
    m = mapping.select(F.col("original_key").alias("_from"), F.col("final_key").alias("_to"))
    cols = [F.coalesce(F.col("_to"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    return df.join(m, df[col] == m["_from"], "left").select(*cols)

"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out() -> F.Column:
    """Whether a document's labels are kept from training: a fifth, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label, chosen by a hash of their ids.

    Held-out and unlabelled documents never enter.  Returns doc_id, text, n_chars (null
    if ``docs`` lacks it), the label as ``y``, and ``n_class``, the number of training
    documents that share the label.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("y"))
    sizes = known.groupBy("y").agg(F.count(F.lit(1)).alias("n_class"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("y = 0").orderBy(*order).limit(per_class).union(
        known.where("y = 1").orderBy(*order).limit(per_class))
    length = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)
    return (docs.select("doc_id", "text", length.cast("long").alias("n_chars"))
            .join(F.broadcast(chosen.join(F.broadcast(sizes), "y")), "doc_id"))

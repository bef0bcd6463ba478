"""Toxicity classifier on character n-grams.

A text's features are the lower-cased runs of five and six characters that it holds,
each scaled by its naive Bayes log-count ratio: how much more often toxic training
texts hold it than others do.  A logistic regression on the scaled features gives the
score.  Few n-grams tell the classes apart, so the model keeps those with the largest
reliable ratios; this also keeps long harmless texts from collecting noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .numbering import stored
from .samples import held_out, labelled_sample
from .wordhash import mix

_U = np.uint64
ORDERS = (5, 6)
TABLE_BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the kept n-grams, by table slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << TABLE_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def ngram_slots(text: bytes | None) -> np.ndarray:
    """Table slots of a UTF-8 text's n-grams of each order in ``ORDERS``, with repeats.

    Characters are code points, lower-cased; tabs and line ends count as spaces, and the
    text is set between two spaces.
    """
    padded = f" {(text or b'').decode(errors='replace').lower()} "
    data = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(_U)
    data[(data >= 9) & (data <= 13)] = 32
    codes, found = np.zeros(len(data) + 1, _U), []
    for n in range(1, min(max(ORDERS), len(data)) + 1):
        codes = codes[:-1] * _U(0x9E3779B97F4A7C15) + data[n - 1:]
        if n in ORDERS:
            found.append((mix(codes + _U(n)) >> _U(64 - TABLE_BITS)).astype(np.int64))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _features(batches):
    for batch in batches:
        slots = [np.unique(ngram_slots(text)).astype(np.int32) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("y"), batch.column("n_class"), pa.array(slots, pa.list_(pa.int32()))],
            ["y", "n_class", "slots"])


def fit_toxicity(sample: DataFrame, kept: int = 1000, least_texts: int = 4, smoothing: float = 1.0,
                 penalty: float = 1e-3, steps: int = 200) -> ToxicityModel | None:
    """Fit on a bounded labelled sample (see ``labelled_sample``).

    N-grams are counted and chosen by Spark; only the chosen ones of each text are
    gathered for the regression, whatever the texts' length.  Classes count as much as
    they do among the labels, so scores mean the same whatever share of each class is in
    the sample.  Returns None when the sample lacks a class.
    """
    # The texts take a tenth of the room of their n-grams, so those are found twice.
    texts = stored(sample.select("y", "n_class", F.col("text").cast("binary")), "toxicity-sample").mapInArrow(
        _features, "y int, n_class long, slots array<int>")
    size = {row["y"]: row["count"] for row in texts.groupBy("y").count().collect()}
    if len(size) < 2:
        return None
    toxic, other = F.sum("y") + smoothing, F.sum(1 - F.col("y")) + smoothing
    ratio = F.log(toxic / (size[1] + 2 * smoothing)) - F.log(other / (size[0] + 2 * smoothing))
    # An n-gram's ratio counts in units of its sampling error.
    best = (texts.select("y", F.explode("slots").alias("slot")).groupBy("slot")
            .agg(F.count(F.lit(1)).alias("texts"), ratio.alias("ratio"),
                 (F.abs(ratio) / F.sqrt(1 / toxic + 1 / other)).alias("strength"))
            .where((F.col("texts") >= least_texts) & (F.col("strength") > 3))
            .orderBy(F.desc("strength"), "slot").limit(kept).select("slot", "ratio").toArrow())
    chosen, ratio = best.column("slot").to_numpy(), best.column("ratio").to_numpy()
    rows = texts.select("y", "n_class", F.array_intersect(
        "slots", F.lit(chosen.tolist()).cast("array<int>")).alias("slots")).toArrow()
    y = rows.column("y").to_numpy().astype(np.float64)
    column = np.full(1 << TABLE_BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    features = np.zeros((len(y), len(chosen)), np.float32)
    for row, slots in enumerate(rows.column("slots").to_pylist()):
        held = column[slots]
        features[row, held] = ratio[held]
    count = {int(c): n for c, n in zip(y, rows.column("n_class").to_numpy())}
    share = np.array([count[int(c)] / (y == c).sum() for c in (0, 1)])[y.astype(int)]
    weights, bias = _logistic(features, y, share / share.mean(), penalty, steps)
    return ToxicityModel(chosen, (weights * ratio).astype(np.float32), float(bias))


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, penalty: float,
              steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient steps; ``share`` weighs the rows."""
    y, share = y.astype(np.float32), share.astype(np.float32)
    weights, bias = np.zeros(x.shape[1], np.float32), np.float32(0)
    ahead, ahead_bias = weights, bias
    rate = np.float32(4 / (np.square(x).sum(1).max(initial=0) + 1))
    for step in range(steps):
        miss = share * (1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y)
        new = ahead - rate * (miss @ x / np.float32(len(y) / 4) + np.float32(penalty) * ahead)
        new_bias = ahead_bias - rate * miss.mean() * 4
        momentum = np.float32(step / (step + 3))
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def toxicity_score(docs: DataFrame, model: ToxicityModel | None) -> F.Column:
    """A column of ``docs`` that scores every whole ``text`` from 0 to 1.

    Null and empty texts hold no n-grams and get the model's base rate.  Without a
    model (no labels of both classes) every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, intercept = shared.value.table(), shared.value.intercept
        margins = []
        for text in texts.to_pylist():
            slots = ngram_slots(text)
            slots = np.unique(slots[table[slots] != 0])
            margins.append(intercept + table[slots].sum(dtype=float))
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))), pa.float64())

    return score(docs["text"].cast("binary"))


def classify_toxicity(docs: DataFrame, train: DataFrame, labels: DataFrame,
                      per_class: int = 3000) -> DataFrame:
    """Learn from ``labels.toxic`` over the texts of ``train``, then score ``docs``.

    The model is fitted on at most ``per_class`` texts of each class.  Returns doc_id,
    held_out (its label is never used), score and predicted (score at least 0.5).

    Every row gets a score by its whole text, repeated rows the same one; null and empty
    texts get the base rate, and a table without rows gives none.  Other columns are
    ignored.
    """
    model = fit_toxicity(labelled_sample(train, labels, "toxic", per_class))
    return docs.select(F.col("doc_id").cast("long"), toxicity_score(docs, model).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    return classify_toxicity(docs, docs, read_table(spark, root, "labels"))

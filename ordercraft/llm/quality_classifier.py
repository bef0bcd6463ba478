"""Quality classifier: a factorization machine over words, structure and length.

The model sums a weight per feature and an interaction per pair of features, where a
pair's interaction is the product of two short vectors.  All pairs together cost linear
time, because they equal half of the squared sum minus the sum of squares.  Features
are the text's words, hashed and weighted by their share, numbers that describe its
structure (capitals, symbols, repetition, word and line lengths), and its length
as the metadata column ``n_chars`` gives it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .samples import held_out, labelled_sample
from .wordhash import window_hashes, word_hashes, word_spans

WORD_BITS = 14
STRUCTURE = 13
_BYTES = np.arange(256)
_CLASSES = np.stack([(_BYTES >= 65) & (_BYTES < 91), (_BYTES >= 48) & (_BYTES < 58),
                     np.isin(_BYTES, list(b".,;:")), np.isin(_BYTES, list(b"!?")),
                     np.isin(_BYTES, list(b"#*$%&|<>@^~=+_\\/{}[]")), _BYTES >= 128]).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weights and interaction vectors per feature, with the scale of the structure numbers."""

    intercept: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        """Score before the logistic function, in time linear in the features."""
        rows = self.vectors[index]
        sums = value @ rows
        squares = np.square(value) @ np.square(rows)
        return self.intercept + float(value @ self.weights[index]) + 0.5 * float((sums * sums - squares).sum())


def text_features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, the root of their shares, and the structure numbers of a UTF-8 text.

    Without ``n_chars``, the text's characters are counted.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    words = len(starts)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(STRUCTURE)
    hashes = word_hashes(data, starts, ends, lower=True)
    slots, counts = np.unique(hashes >> np.uint64(64 - WORD_BITS), return_counts=True)
    share = np.bincount(data, minlength=256) @ _CLASSES.T / len(data)
    lines = text.count(b"\n") + 1
    pairs = window_hashes(hashes, 2)
    if n_chars is None:
        n_chars = int(((data & 0xC0) != 0x80).sum())
    structure = np.array([
        *np.sqrt(share), np.log1p(words), np.log1p(max(n_chars, 0)),
        (ends - starts).mean(), np.log1p(words / lines),
        len(np.unique(hashes)) / words ** 0.9, len(np.unique(pairs)) / max(len(pairs), 1),
        float((hashes[1:] == hashes[:-1]).mean()) if words > 1 else 0.0])
    return slots.astype(np.int64), np.sqrt(counts / words), structure


def _features(batches):
    for batch in batches:
        rows = [text_features(t or b"", n) for t, n in
                zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("y"), batch.column("n_class"),
             *(pa.array([r[i] for r in rows], pa.list_(kind))
               for i, kind in enumerate((pa.int64(), pa.float64(), pa.float64())))],
            ["y", "n_class", "slots", "shares", "structure"])


def fit_quality(sample: DataFrame, rank: int = 8, passes: int = 30, rate: float = 0.05,
                penalty: float = 1e-4, batch: int = 64) -> QualityModel | None:
    """Fit on a bounded labelled sample (see ``labelled_sample``) by adaptive gradient steps.

    Returns None when the sample lacks a class.
    """
    schema = "y int, n_class long, slots array<long>, shares array<double>, structure array<double>"
    rows = (sample.select("y", "n_class", "n_chars", F.col("text").cast("binary"))
            .mapInArrow(_features, schema).toArrow())
    y = rows.column("y").to_numpy().astype(np.float64)
    if len(set(y)) < 2:
        return None
    structure = np.array(rows.column("structure").to_pylist())
    mean, spread = structure.mean(0), structure.std(0) + 1e-6
    numbers = np.clip((structure - mean) / spread, -5, 5)
    slots, shares = (rows.column(c).combine_chunks() for c in ("slots", "shares"))
    ends = slots.offsets.to_numpy()
    slots, shares = slots.values.to_numpy(), shares.values.to_numpy()
    extra = np.arange(STRUCTURE) + (1 << WORD_BITS)
    texts = [(np.concatenate([slots[a:b], extra]), np.concatenate([shares[a:b], n]))
             for a, b, n in zip(ends, ends[1:], numbers)]
    # Classes count as much in training as they do among the labels.
    count = {int(c): n for c, n in zip(y, rows.column("n_class").to_numpy())}
    weight = np.array([count[int(c)] / (y == c).sum() for c in y])
    weight /= weight.mean()
    return _descend(texts, y, weight, mean, spread, rank, passes, rate, penalty, batch)


def _descend(texts, y, weight, mean, spread, rank, passes, rate, penalty, batch) -> QualityModel:
    draw = np.random.RandomState(1)
    size = (1 << WORD_BITS) + STRUCTURE
    weights, vectors, bias = np.zeros(size), draw.normal(0, 0.01, (size, rank)), 0.0
    past_w, past_v, past_b = np.full(size, 1e-2), np.full((size, rank), 1e-2), 1e-2
    for _ in range(passes):
        order = draw.permutation(len(y))
        for at in range(0, len(y), batch):
            chosen = order[at:at + batch]
            index = np.concatenate([texts[i][0] for i in chosen])
            value = np.concatenate([texts[i][1] for i in chosen])
            sizes = np.array([len(texts[i][0]) for i in chosen])
            firsts = np.cumsum(sizes) - sizes
            rows = vectors[index] * value[:, None]
            sums = np.add.reduceat(rows, firsts)
            pairs = 0.5 * (np.square(sums) - np.add.reduceat(np.square(rows), firsts)).sum(1)
            margin = bias + np.add.reduceat(weights[index] * value, firsts) + pairs
            miss = weight[chosen] * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y[chosen]) / len(chosen)
            each = np.repeat(miss, sizes) * value
            slope_v = each[:, None] * (np.repeat(sums, sizes, 0) - rows)
            used, where = np.unique(index, return_inverse=True)
            step_w = np.bincount(where, each, len(used)) + penalty * weights[used]
            step_v = np.stack([np.bincount(where, slope_v[:, k], len(used)) for k in range(rank)], 1)
            step_v += penalty * vectors[used]
            past_w[used] += step_w ** 2
            past_v[used] += step_v ** 2
            past_b += miss.sum() ** 2
            weights[used] -= rate * step_w / np.sqrt(past_w[used])
            vectors[used] -= rate * step_v / np.sqrt(past_v[used])
            bias -= rate * miss.sum() / np.sqrt(past_b)
    return QualityModel(bias, weights, vectors, mean, spread)


def quality_score(docs: DataFrame, model: QualityModel | None) -> F.Column:
    """A column of ``docs`` that scores every whole ``text`` from 0 to 1.

    Uses ``n_chars`` where the table has it and it is not null, else the text's length.
    Null and empty texts have no words and all structure numbers zero.  Without a model
    (no labels of both classes) every score is 1.
    """
    if model is None:
        return F.lit(1.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        fitted, extra = shared.value, np.arange(STRUCTURE) + (1 << WORD_BITS)
        margins = []
        for text, n_chars in zip(texts.to_pylist(), lengths.to_pylist()):
            slots, shares, structure = text_features(text or b"", n_chars)
            numbers = np.clip((structure - fitted.mean) / fitted.spread, -5, 5)
            margins.append(fitted.margin(np.concatenate([slots, extra]), np.concatenate([shares, numbers])))
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))), pa.float64())

    length = docs["n_chars"] if "n_chars" in docs.columns else F.lit(None)
    return score(docs["text"].cast("binary"), length.cast("long"))


def classify_quality(docs: DataFrame, train: DataFrame, labels: DataFrame,
                     per_class: int = 3000) -> DataFrame:
    """Learn from ``labels.quality`` over the texts of ``train``, then score ``docs``.

    The model is fitted on at most ``per_class`` texts of each class.  Returns doc_id,
    held_out (its label is never used), score and predicted (score at least 0.3).
    """
    model = fit_quality(labelled_sample(train, labels, "quality", per_class))
    return docs.select(F.col("doc_id").cast("long"), quality_score(docs, model).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    return classify_quality(docs, docs, read_table(spark, root, "labels"))

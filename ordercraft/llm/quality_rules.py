"""Text quality rules whose cutoffs come with a guarantee.

Each rule rejects texts whose measure lies above a cutoff.  Cutoffs are chosen per
language from documents labelled good: a cutoff may be used only if an exact
binomial bound shows that it rejects few good documents.  All cutoffs are tested at
once, so the allowed error is divided among them.  A language with too few labels
to prove anything gets no cutoffs and loses no documents to them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .numbering import stored
from .wordhash import window_hashes, word_hashes, word_spans

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Risk:
    """At most ``rejected`` of a language's good documents, with confidence 1 - ``error``."""

    rejected: float = 0.02
    error: float = 0.05


def _rules() -> dict[str, tuple[F.Column, list[float]]]:
    """Each rule's measure and the cutoffs to choose from, strictest first."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    shares = [i / 50 for i in range(1, 50)]
    return {
        "long_words": (F.col("word_chars") / words, [6 + i / 2 for i in range(49)]),
        "symbols": (F.col("n_symbols") / words, shares),
        "repeated_lines": (F.col("n_dup_lines") / words, [i / 500 for i in range(1, 50)]),
        "repeated_words": (F.col("n_repeat_words") / words, shares),
    }


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return 0, 0, 0, 0, 0
    spaces = len(data) - int((ends - starts).sum())
    chars = int(((data & 0xC0) != 0x80).sum()) - spaces
    seen, repeated_lines = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(b" \t\r\x0b\x0c"):
            seen.add(line)
    repeated = 0
    windows = window_hashes(word_hashes(data, starts, ends), 3)
    if len(windows):
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        often, inside = counts[which] > 1, np.zeros(len(starts), bool)
        for i in range(3):
            inside[i:i + len(often)] |= often
        repeated = int(inside.sum())
    return len(starts), chars, int(_SYMBOL[data].sum()), repeated_lines, repeated


def _measure(batches):
    for batch in batches:
        rows = [text_measures(t or b"") for t in batch.column(2).to_pylist()]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)],
            ["doc_id", "stratum", *MEASURES])


def _log_at_most(k: int, n: int, p: float) -> float:
    """Log probability of at most ``k`` successes in ``n`` trials."""
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
             + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms))


def proven(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether the exact upper bound on the rejection rate is at most ``risk``."""
    return good > 0 and rejected < risk * good and _log_at_most(rejected, good, risk) <= math.log(error)


def _exceeded(measure: F.Column, cutoffs: list[float]) -> F.Column:
    """How many of the cutoffs lie below the measure."""
    return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: measure > cutoff))


def choose_cutoffs(measured: DataFrame, good: DataFrame, risk: Risk) -> dict[str, dict[str, float]]:
    """The strictest proven cutoff per language and rule.

    ``good`` holds the doc_ids of documents labelled good.  Only counts per language,
    rule and candidate cutoff reach the driver, and only for languages with enough
    labels to prove a cutoff that rejects nothing.
    """
    rules = _rules()
    least = math.log(1 / risk.error) / (risk.rejected / len(rules))
    labelled = measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    levels = [_exceeded(measure, cutoffs).alias(name) for name, (measure, cutoffs) in rules.items()]
    counts = labelled.select("stratum", *levels).groupBy("stratum", *rules).count()
    per_rule = (counts.select("stratum", "count", F.explode(F.array(*(
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("level")) for n in rules))).alias("r"))
        .groupBy("stratum", "r.rule", "r.level").agg(F.sum("count").alias("n")))
    enough = (labelled.groupBy("stratum").count().where(F.col("count") >= least)
              .select("stratum"))
    found: dict[str, dict[str, dict[int, int]]] = {}
    for row in per_rule.join(enough, "stratum", "left_semi").collect():
        found.setdefault(row["stratum"], {}).setdefault(row["rule"], {})[row["level"]] = row["n"]
    tests = sum(len(c) for _, c in rules.values()) * max(len(found), 1)
    chosen: dict[str, dict[str, float]] = {}
    for stratum, by_rule in found.items():
        for rule, by_level in by_rule.items():
            total = sum(by_level.values())
            for i, cutoff in enumerate(rules[rule][1]):
                above = sum(n for level, n in by_level.items() if level > i)
                if proven(above, total, risk.rejected / len(rules), risk.error / tests):
                    chosen.setdefault(stratum, {})[rule] = cutoff
                    break
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs doc_id, text and lang; ``labels`` needs doc_id and quality (1 is
    good).  Other columns are ignored.  A null text has no words; a null language is
    a stratum of its own.  Repeated rows are judged alike, and empty tables give no
    rows.  ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word runs; they are never kept.

    Returns doc_id, the five measures, base_failed and kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("stratum"),
                       F.col("text").cast("binary"))
    schema = "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = stored(rows.mapInArrow(_measure, schema), "text-measures")
    cutoffs = choose_cutoffs(measured, labels.where("quality = 1"), risk)
    rules = _rules()
    table = spark.createDataFrame(
        [(s, *(by_rule.get(r, math.inf) for r in rules)) for s, by_rule in cutoffs.items()],
        "stratum string, " + ", ".join(f"max_{r} double" for r in rules))
    within = F.lit(True)
    for name, (measure, _) in rules.items():
        within = within & (measure <= F.coalesce(f"max_{name}", F.lit(math.inf)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(table, "stratum", "left")
            .select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & within).alias("kept")))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge the whole ``documents`` table with cutoffs proven on ``labels``."""
    return apply_quality_rules(read_table(spark, root, "documents"),
                               read_table(spark, root, "labels"))

"""Find stretches of text that repeat with a fixed period, and drop the repeats.

Each word is compared with its earlier occurrence.  While the distance between the
two, the lag, stays the same from word to word, the match on that diagonal grows; when
the lag changes, a match that was long enough is a run and is emitted at once.

An occurrence counts only if the words before it match too, over a window at least as
long as the lag.  With such a window the nearest earlier occurrence inside a run always
lies exactly one period back: two different periods of a stretch that covers both would
have a common divisor as an even shorter period.  So one diagonal is active at a time
for each scale of lags, and scales double, which makes the work n log n words even for
texts that repeat a single word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import mix, window_hashes, word_hashes, word_spans

LEAST_WORDS = 24
LEAST_REPEATS = 3
BATCH = 256
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _diagonals(windows: list[int], width: int):
    """Yield (last window, matched words, lag) of every diagonal as it ends."""
    latest: dict[int, int] = {}
    lag = matched = 0
    for at, window in enumerate(windows):
        found = at - latest.get(window, at)
        latest[window] = at
        if found == lag:
            matched += 1
        else:
            if lag:
                yield at - 1, matched, lag
            lag, matched = found, width
    if lag:
        yield len(windows) - 1, matched, lag


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in an array of word hashes.

    A run has at least ``least_words`` words and ``least_repeats`` (three or more)
    periods, and its period is the smallest one.  Runs come in order of start and period.
    """
    # The shortest match between a run and itself one period later, over all short periods.
    width = min(max(least_words - lag, (least_repeats - 1) * lag) for lag in range(1, max(least_words, 2)))
    windows, shortest, runs = window_hashes(words, width), 1, []
    while len(np.unique(windows)) < len(windows):
        for last, matched, lag in _diagonals(windows.tolist(), width):
            length = matched + lag
            if shortest <= lag <= width and length >= max(least_words, least_repeats * lag):
                runs.append((last + width - length, length, lag))
        shortest = width + 1
        grown = min(2 * width, (least_repeats - 1) * shortest)
        count = max(len(words) - grown + 1, 0)
        windows = mix(windows[:count] * _STEP + windows[grown - width:][:count])
        width = grown
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, least_words: int, least_repeats: int) -> tuple[int, list, bytes]:
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    runs = periodic_runs(word_hashes(data, starts, ends), least_words, least_repeats)
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return len(starts), runs, b" ".join(words)


def _find(batches, least_words: int, least_repeats: int):
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            rows = batch.slice(at, BATCH)
            found = [_collapse(text or b"", least_words, least_repeats) for text in rows.column(1).to_pylist()]
            counts, runs, texts = zip(*found)
            runs = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(runs, RUNS),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                       least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find every periodic run of each document and its text without the repeats.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Words are separated by
    ASCII white space.  A null or empty text has no words and no runs.  Repeated rows
    are treated alike, an empty table gives no rows, and texts of any length are
    searched whole, each in one task.

    Returns doc_id, n_words, runs (start and length in words, and period; ordered by
    start and period) and collapsed: the words, joined by single spaces, that no run
    contains after its first period.
    """
    find = partial(_find, least_words=least_words, least_repeats=least_repeats)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
              "collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per document: its run with the most repeats, and checksums of all runs and words.

    Ties go to the first run, then the shorter period.  Documents without runs have nulls.
    """
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string(
        "%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

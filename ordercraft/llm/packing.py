"""Pack documents into token sequences with as few sequences as possible.

Only the lengths of pieces matter for packing, and there are at most as many
lengths as a sequence has tokens.  The plan is therefore made from a histogram of
lengths: it lists combinations of lengths and how often each is used.  A piece then
finds its sequence from its length and its number among pieces of that length.

The plan indexes the sums of one, two and three available lengths by the sum.
From the longest length down, it looks up the exact rest of the sequence and uses
each complement as often as the counts allow.  What is left goes, longest first,
to the open sequences with the smallest sufficient gap.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .byte_bpe import load_byte_encoder
from .numbering import number_within, stored

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches, tokenizer: str, tokens: int, end_id: int):
    """Tokenize documents and cut the long ones so that only the first piece is short."""
    encoder = load_byte_encoder(tokenizer)
    for batch in batches:
        ids = batch.column(0).to_pylist()
        rows = []
        for at in range(0, len(ids), 256):
            for doc_id, text in zip(ids[at:], batch.column(1).slice(at, 256).to_pylist()):
                encoded = array("I", [*encoder.encode(text or ""), end_id]).tobytes()
                count = len(encoded) // 4
                start, piece = 0, 0
                while start < count:
                    length = (count - start - 1) % tokens + 1
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(memoryview(encoded)[4 * start:4 * (start + length)])))
                    start, piece = start + length, piece + 1
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                      pa.int64(), pa.int64()))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


class _SumIndex:
    """Available lengths by the sum of one, two or three of them.

    ``pairs`` holds, for each sum, the shorter lengths of the pairs that make it.  A triple
    is a length and a pair that makes the rest.  Counts only fall, so a sum whose pairs
    are all used up is ``spent`` for good, and no triple looks there again.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        lengths = np.flatnonzero(counts)
        self.pairs = []
        for total in range(len(counts)):
            shorter = lengths[:np.searchsorted(lengths, total // 2, side="right")]
            self.pairs.append(shorter[counts[total - shorter] > 0].astype(np.int32))
        self.spent = np.array([not len(pairs) for pairs in self.pairs])

    def find(self, rest: int, held: int) -> tuple[int, ...] | None:
        """Lengths that add up to ``rest`` exactly, while one of length ``held`` is in use."""
        left = self.counts.copy()
        left[held] -= 1
        if left[rest] > 0:
            return (rest,)
        return self._pair(rest, left) or self._triple(rest, left)

    def _pair(self, rest: int, left: np.ndarray) -> tuple[int, ...] | None:
        if self.spent[rest]:
            return None
        shorter = self.pairs[rest]
        shorter = self.pairs[rest] = shorter[(self.counts[shorter] > 0) & (self.counts[rest - shorter] > 0)]
        self.spent[rest] = not len(shorter)
        longer = rest - shorter
        at = np.flatnonzero((left[shorter] > 0) & (left[longer] > (shorter == longer)))
        return (int(longer[at[0]]), int(shorter[at[0]])) if len(at) else None

    def _triple(self, rest: int, left: np.ndarray) -> tuple[int, ...] | None:
        for first in np.flatnonzero((left[:rest] > 0) & ~self.spent[rest:0:-1])[::-1]:
            left[first] -= 1
            pair = self._pair(rest - int(first), left)
            left[first] += 1
            if pair:
                return (int(first), *pair)
        return None


def plan_sequences(histogram: dict[int, int], tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each, for all pieces."""
    counts = np.zeros(tokens + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    index = _SumIndex(counts)
    residual = {}
    for length in range(tokens, 0, -1):
        while counts[length]:
            rest = index.find(tokens - length, length) if length < tokens else ()
            if rest is None:
                residual[length] = int(counts[length])
                counts[length] = 0
                break
            combination = (length, *rest)
            times = min(int(counts[n]) // combination.count(n) for n in set(combination))
            for n in combination:
                counts[n] -= times
            plan.append((combination, times))
    return plan + _best_fit(residual, tokens)


def _best_fit(residual: dict[int, int], tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first into the smallest sufficient gap, many equal sequences at a time."""
    open_by_gap: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(residual, reverse=True):
        left = residual[length]
        while left:
            gap = min((g for g, held in open_by_gap.items() if g >= length and held), default=None)
            if gap is None:
                each = tokens // length
                full, more = divmod(left, each)
                for combination, times in (((length,) * each, full), ((length,) * more, 1)):
                    if combination and times:
                        open_by_gap[tokens - sum(combination)][combination] += times
                break
            combination, times = open_by_gap[gap].popitem()
            each = min(gap // length, left)
            used = min(times, left // each)
            if times > used:
                open_by_gap[gap][combination] = times - used
            open_by_gap[gap - each * length][combination + (length,) * each] += used
            left -= used * each
    return [item for held in open_by_gap.values() for item in held.items()]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first piece number, first sequence, offset in the sequence)."""
    sequence, taken, places = 0, defaultdict(int), defaultdict(list)
    for combination, times in plan:
        offset = 0
        for length in combination:
            places[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _place(batches, places):
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        numbers = batch.column("number").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                table = places.value[int(lengths[rows[0]])]
                at = np.searchsorted(table[:, 0], numbers[rows], "right") - 1
                sequence[rows] = table[at, 1] + numbers[rows] - table[at, 0]
                offset[rows] = table[at, 2]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
             pa.array(sequence), pa.array(offset)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS,
                   end_id: int = 0) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``tokens`` ids.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is the
    path of a byte-level tokenizer file that every machine can read.  A document is
    its ids followed by ``end_id``, so a null or empty text gives one id.  Documents
    longer than a sequence are cut into full pieces, of which the first may be
    shorter.  Repeated rows are packed as often as they occur; an empty table gives
    no rows.

    Returns one row per piece: doc_id, piece, start (ids of the document before it),
    length, ids_crc32, sequence_id and offset (its place there; places have no gaps).
    """
    spark = docs.sparkSession
    cut = partial(_cut, tokenizer=tokenizer, tokens=tokens, end_id=end_id)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES),
                    "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, tokens)))
    numbered = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number",
                             spread=64)
    return numbered.mapInArrow(partial(_place, places=places),
                               PIECES + ", sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table with the byte-level tokenizer in ``folder``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json")

"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Linked sets of a given size differ in at most H shingles, so if all
possible shingles are dealt into H + 1 segments by a hash, linked sets agree on at
least one segment.  Documents are indexed by the content of their segments, and only
documents that share an entry are compared.

A segment that holds fewer than two of a document's shingles says little and is not
indexed.  A document that skips some segments pays for them: in as many other
segments it also indexes every subset that lacks one shingle.  Two linked documents
then still meet, because segments that both skip leave fewer differences for the
others than one each.  The number of segments depends on the smaller set's size, which
is known up to a size band; a document is indexed for every band its smaller partners
can be in.

Equal sets form classes first, and one document stands for each class.  Texts are
hashed twice, once for the classes and once for the index, because the index is larger
than the texts and is cheaper to compute again than to store.  First every set is compared
with one other only, the most central one that it shares an entry with.  Pairs inside an
entry are compared further just where its documents are not yet connected, so a large
group of near copies never produces all its pairs and no connection is lost.

Before two sets are fetched, 512-bit parity sketches rule out most unlike pairs.  Every
shingle flips one bit, so two sets differ in at least as many shingles as their sketches
differ in bits; the test never rejects a linked pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .components import connected_components
from .numbering import stored
from .wordhash import mix, window_hashes, word_hashes, word_spans

BAND_GROWTH = 1.25
INDEXED_FROM = 2
SKETCH_LONGS = 8
FILTER_WORDS = 1 << 17
_U = np.uint64


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word runs, A-Z taken as a-z.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(data, *word_spans(data), lower=True)
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band number, segments) for every band that may hold a smaller or equal partner."""
    least, bands = -(-size * percent // 100), []
    low, number = 1, 0
    while low <= size:
        after = max(low + 1, int(low * BAND_GROWTH))
        if after > least:
            bands.append((number, (100 - percent) * (after - 1) // percent + 1))
        low, number = after, number + 1
    return bands


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a shingle set is indexed."""
    entries = []
    for band, segments in size_bands(len(shingles), percent):
        if segments == 1:
            continue  # linked sets this small are equal
        codes = mix(shingles + _U(0x9E3779B97F4A7C15 * (band + 1) % 2**64))
        segment = ((codes >> _U(40)) * _U(segments) >> _U(24)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        codes, segment = codes[order], segment[order]
        held = np.bincount(segment, minlength=segments)
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(codes)])
        ends = np.cumsum(held)
        content = sums[ends] - sums[ends - held]
        salt = mix(np.arange(segments).astype(_U) * _U(1 << 12) + _U(band))
        indexed = held >= INDEXED_FROM
        skipped = segments - int(indexed.sum())
        if skipped:
            roomy = np.cumsum(held > INDEXED_FROM)
            if roomy[-1] >= skipped:
                upto = int(np.searchsorted(roomy, skipped))
            else:
                upto, indexed = segments, held >= 0
            lacking = (held[segment] > INDEXED_FROM) & (segment <= upto)
            at = segment[lacking]
            entries.append(mix((content[at] - codes[lacking]) ^ salt[at]))
        entries.append(mix(content[indexed] ^ salt[indexed]))
    return np.concatenate(entries) if entries else np.zeros(0, _U)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit string in which every shingle flips one bit."""
    slots = (shingles >> _U(55)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * SKETCH_LONGS) & 1).view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    return int(shingles.sum(dtype=_U).astype(np.int64))


def _signatures(batches, width: int):
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = batch.slice(at, 512)
            sets = [shingle_set(t or b"", width) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64()),
                 pa.array([_set_key(mix(s)) for s in sets], pa.int64()),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _index(batches, width: int, percent: int):
    """Entries of every set; a set that repeats within a task is indexed once."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            keys, entries = [], [np.zeros(0, _U)]
            for text in batch.column(0).slice(at, 512).to_pylist():
                shingles = shingle_set(text or b"", width)
                key = _set_key(shingles)
                if key not in seen:
                    seen.add(key)
                    entries.append(index_entries(shingles, percent))
                    keys.append(np.full(len(entries[-1]), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *keys])),
                 pa.array(np.concatenate(entries).view(np.int64))], ["set_a", "entry"])


def _sets(batches, width: int):
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = batch.slice(at, 512)
            sets = [shingle_set(t or b"", width).view(np.int64) for t in rows.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets),
                                                          pa.array(np.concatenate(sets)))],
                ["doc_id", "shingles"])


def _linked(batches, percent: int):
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        keep = []
        for a, b in zip(left, right):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``wanted``.

    A hashed bit map drops most other rows before any text is shuffled.  It is broadcast
    and has at most ``FILTER_WORDS`` rows of 64 bits, whatever the number of documents;
    the join after it is exact.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    placed = [(slot / 64).cast("int").alias("word"), (slot % 64).cast("int").alias("bit")]
    words = wanted.select(*placed).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    likely = (rows.select("*", *placed).join(F.broadcast(words), "word")
              .where(F.getbit("bits", "bit") == 1).select(rows.columns))
    return likely.join(wanted, "doc_id", "left_semi")


def _verify(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets reach the threshold."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    sets = stored(_only(rows, wanted).mapInArrow(
        partial(_sets, width=width), "doc_id long, shingles array<long>"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("left")), "u")
            .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("right")), "v"))
    return stored(both.mapInArrow(partial(_linked, percent=percent), "u long, v long"), "links")


def _may_link(percent: int) -> F.Column:
    """Whether sizes and sketches of two sets allow the threshold."""
    sizes = F.col("u_size") + F.col("v_size")
    differing = sum(F.bit_count(F.col("u_sketch")[i].bitwiseXOR(F.col("v_sketch")[i]))
                    for i in range(SKETCH_LONGS))
    return ((100 * F.least("u_size", "v_size") >= percent * F.greatest("u_size", "v_size"))
            & ((100 + percent) * differing <= (100 - percent) * sizes))


def _named(df: DataFrame, side: str) -> DataFrame:
    """Columns of one side of a pair: doc_id becomes the side's name, others get it as prefix."""
    return df.select(*(F.col(c).alias(side if c == "doc_id" else f"{side}_{c}") for c in df.columns))


def _hubs(shared: DataFrame) -> DataFrame:
    """One other set for every set that shares entries: the best connected one.

    In a group of near copies that is the text they were copied from, or the copy nearest
    to it.  A set shares most entries with sets that are like it, so the number of sets
    met over all its entries tells how central it is.
    """
    held = shared.groupBy("entry").agg(F.count(F.lit(1)).alias("held"))
    central = shared.join(held, "entry").groupBy("set_a").agg(F.sum("held").alias("met"))
    hubs = (shared.join(central, "set_a").groupBy("entry")
            .agg(F.max(F.struct("met", "set_a")).alias("hub")))
    return (shared.join(hubs, "entry").where(F.col("set_a") != F.col("hub.set_a"))
            .groupBy(F.col("set_a").alias("v_set_a")).agg(F.max("hub").alias("hub"))
            .select("v_set_a", F.col("hub.set_a").alias("u_set_a")))


def ngram_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the similarity of their ``width``-word shingles.

    Two documents link when ``100 * common >= percent * all`` over their shingle sets.
    Needs ``doc_id`` and ``text``; other columns are ignored.  Null texts and texts
    without words have no shingles and link with nothing.  Each row is judged by its
    own text, also where rows share a doc_id.  An empty table gives no rows.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    signatures = stored(rows.mapInArrow(
        partial(_signatures, width=width),
        "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "signatures")
    classes = stored(
        signatures.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch")), "classes")

    entry = Window.partitionBy("entry")
    shared = stored(
        rows.select("text").mapInArrow(partial(_index, width=width, percent=percent), "set_a long, entry long")
        .withColumn("first", F.min("set_a").over(entry))
        .withColumn("last", F.max("set_a").over(entry))
        .where("first != last").select("set_a", "entry").distinct(), "shared-entries")
    sketches = classes.select("set_a", F.col("class_id").alias("doc_id"), F.col("n_shingles").alias("size"), "sketch")
    stars = (_hubs(shared).join(_named(sketches, "u"), "u_set_a").join(_named(sketches, "v"), "v_set_a")
             .where(_may_link(percent)).select("u", "v"))
    links = _verify(stars, rows, width, percent)
    found = connected_components(links)

    # Entries whose documents are still apart; those with the same documents count once.
    homes = sketches.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    placed = shared.join(homes.select("set_a", "doc_id", "component_id"), "set_a")
    apart = (placed.groupBy("entry").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .where("low != high").groupBy("n", "who").agg(F.min("entry").alias("entry")))
    members = stored(placed.join(apart.select("entry"), "entry", "left_semi")
                     .join(sketches.drop("doc_id"), "set_a"), "open-entries")
    others = (_named(members, "u").join(
        _named(members, "v"), (F.col("u_entry") == F.col("v_entry")) & (F.col("u") < F.col("v"))
        & (F.col("u_component_id") != F.col("v_component_id")) & _may_link(percent))
        .select("u", "v").distinct())
    more = _verify(others, rows, width, percent)
    found = connected_components(found.toDF("u", "v").union(more))

    class_of = classes.drop("sketch").join(found.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id"))
    return (signatures.drop("sketch").join(class_of, ["n_shingles", "set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def run_ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """Link the whole ``documents`` table on four-word shingles at 85 percent."""
    return ngram_join(read_table(spark, root, "documents"), width=4, percent=85)

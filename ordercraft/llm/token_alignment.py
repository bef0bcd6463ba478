"""Align the tokens of two tokenizers over the bytes of each document.

Where both tokenizers end a token at the same byte, a group closes.  Tokens whose bytes
overlap are linked, and each link is counted over the whole corpus.

A byte range of a document yields a fragment: tokens before its first common end (open
towards the left), closed groups, and tokens after its last common end (open towards the
right).  Joining two fragments closes the group between them.  Joins may be bracketed in
any way, so the ranges of a very long document are encoded in different tasks and joined
as a tree.

Neither tokenizer lets a token run over a space that follows another character, so texts
are encoded word by word, and a word that occurs many times in a batch is aligned once.
A word that lies across two ranges gives each range the tokens that end there.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache, partial, reduce
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from ordercraft.sources.tables import read_table

from .byte_bpe import load_byte_encoder
from .numbering import stored

RANGE_BYTES = 64 << 10
BATCH_BYTES = 4 << 20
FAN_IN = 8
LONGEST = 1 << 40
# A space after another character starts a new word, unless it ends the text.
_WORD_START = re.compile(r"(?<=\S) (?!\Z)")

# A range holds whole words (text) and the words across its edges, with the byte at which
# each begins and the edge that cuts it.
RANGES = {"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int64(), "text": pa.string(),
          "left": pa.string(), "left_at": pa.int64(), "left_edge": pa.int64(),
          "right": pa.string(), "right_at": pa.int64(), "right_edge": pa.int64()}
FRAGMENTS = {"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int64(), "batch": pa.int64(), "lost": pa.bool_(),
             "cut": pa.bool_(), "head": pa.binary(), "tail": pa.binary(), "n_a": pa.int64(), "n_b": pa.int64(),
             "n_groups": pa.int64(), "groups": pa.string(), "links": pa.list_(pa.int64()),
             "times": pa.list_(pa.int64())}
_NONE = np.zeros(0, np.int64)


class Fragment(NamedTuple):
    """What a byte range contributes.

    ``cut`` says whether it has a common end.  Open tokens are rows of (tokenizer, id,
    end byte); a fragment without a common end has all of them in ``head``.  ``links``
    are distinct id pairs, a << 32 | b, found ``times`` times.
    """

    cut: bool = False
    head: bytes = b""
    tail: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: np.ndarray = _NONE
    times: np.ndarray = _NONE


BOUNDARY = Fragment(cut=True)


def _closed(tokens: bytes) -> Fragment:
    """The one group that these tokens form."""
    if not tokens:
        return BOUNDARY
    side, ids, ends = np.frombuffer(tokens, np.int64).reshape(-1, 3).T
    a, b, every = ids[side == 0], ids[side == 1], np.unique(ends)
    links = (a[np.searchsorted(ends[side == 0], every)] << 32) | b[np.searchsorted(ends[side == 1], every)]
    text = ",".join(map(str, a)) + "|" + ",".join(map(str, b)) + ";"
    return Fragment(True, b"", b"", len(a), len(b), 1, text, *np.unique(links, return_counts=True))


def _sum(parts: list[Fragment]) -> Fragment:
    """Consecutive closed groups as one fragment."""
    links, at = np.unique(np.concatenate([p.links for p in parts]), return_inverse=True)
    times = np.zeros(len(links), np.int64)
    np.add.at(times, at, np.concatenate([p.times for p in parts]))
    return Fragment(True, b"", b"", sum(p.n_a for p in parts), sum(p.n_b for p in parts),
                    sum(p.n_groups for p in parts), "".join(p.groups for p in parts), links, times)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if not left.cut:
        return right._replace(head=left.head + right.head)
    if not right.cut:
        return left._replace(tail=left.tail + right.head)
    return _sum([left, _closed(left.tail + right.head), right])._replace(head=left.head, tail=right.tail)


def fragment(tokens: np.ndarray) -> Fragment:
    """The fragment of rows of (tokenizer, id, end byte), each tokenizer's in order."""
    common = np.intersect1d(*(tokens[tokens[:, 0] == side, 2] for side in (0, 1)))
    if not len(common):
        return Fragment(head=tokens.tobytes())
    group = np.searchsorted(common, tokens[:, 2])
    parts = [tokens[group == i].tobytes() for i in range(len(common) + 1)]
    return _sum([BOUNDARY, *map(_closed, parts[1:-1])])._replace(head=parts[0], tail=parts[-1])


def split_words(text: str) -> list[str]:
    """Words that are encoded by themselves; each stands for a space and what follows."""
    return _WORD_START.split(text)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


class Aligner:
    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = load_byte_encoder(a_path), SentencePieceProcessor(model_file=b_path)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes = [self.a.token_bytes, [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in self.bytes]
        # Ids as text, with the sign after them inside and at the end of a group's side.
        self.names = [f"{i}{sign}" for sizes, signs in zip(self.sizes, (",|", ",;")) for sign in signs
                      for i in range(len(sizes))]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of both tokenizers, and which words lose bytes; those get no ids."""
        a = [self.a.encode(" " + word) for word in words]
        b = self.b.encode(words, num_threads=1)
        lost = np.zeros(len(words), bool)
        if b"".join(map(self.bytes[1].__getitem__, chain.from_iterable(b))) != "".join(
                " " + word for word in words).encode():
            for i, word in enumerate(words):
                if b"".join(map(self.bytes[1].__getitem__, b[i])) != (" " + word).encode():
                    lost[i], a[i], b[i] = True, [], []
        return a, b, lost

    def open_word(self, word: str, at: int, after: int, until: int) -> Fragment | None:
        """The part of a word, whose space lies at byte ``at``, that ends in a range."""
        *ids, lost = self.encode([word])
        if lost[0]:
            return None
        tokens = np.concatenate([np.column_stack([
            np.full(len(found[0]), side), found[0], at + np.cumsum(self.sizes[side][found[0]])])
            for side, found in enumerate(ids)]).astype(np.int64)
        return fragment(tokens[(tokens[:, 2] > after) & (tokens[:, 2] <= until)])

    def align(self, texts: list[str | None]) -> list[Fragment | None]:
        """The closed groups of each text; None if bytes are lost."""
        number = defaultdict(count().__next__)
        known = [[] if text is None else list(map(number.__getitem__, text.split(" "))) for text in texts]
        uneven = np.array([not word or word[-1].isspace() for word in number], bool)
        for i, text in enumerate(texts):
            if known[i] and uneven[known[i]].any():
                known[i] = list(map(number.__getitem__, split_words(text)))
        words = list(number)
        a, b, lost = self.encode(words)
        counts = [np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a, b)]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip((a, b), counts))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ending = np.zeros(int(a_ends.max(initial=0)) + 1, np.int8)
        ending[a_ends] += 1
        ending[b_ends] += 1
        every, common = np.flatnonzero(ending), np.flatnonzero(ending == 2)
        links, link = np.unique((a[np.searchsorted(a_ends, every)] << 32) | b[np.searchsorted(b_ends, every)],
                                return_inverse=True)
        word_ends = np.concatenate([[0], a_ends])[np.cumsum(counts[0])]
        link_ends, group_ends = (np.searchsorted(ends, word_ends, "right") for ends in (every, common))
        groups = self._texts(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), counts)

        flat = np.fromiter(chain.from_iterable(known), np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(of_text) for of_text in known])]).astype(np.int64)
        n_links = np.diff(link_ends, prepend=0)[flat]
        at = np.repeat(link_ends[flat] - np.cumsum(n_links), n_links) + np.arange(n_links.sum())
        text_of = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), n_links)
        keys, times = np.unique(text_of * max(len(links), 1) + link[at], return_counts=True)
        key_ends = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(links), 1))
        found = links[keys % max(len(links), 1)] if len(links) else _NONE
        losing = _sums(lost[flat], bounds) > 0
        totals = [_sums(n[flat], bounds).tolist() for n in (*counts, np.diff(group_ends, prepend=0))]
        return [None if losing[i] else Fragment(True, b"", b"", *sums, "".join(map(groups.__getitem__, known[i])),
                                                found[start:end], times[start:end])
                for i, (start, end, *sums) in enumerate(zip(key_ends, key_ends[1:], *totals))]

    def _texts(self, a, b, a_group, b_group, counts) -> list[str]:
        """Groups of every word as text, for example ``17,4|9;3|1,2;``."""
        first_b = 2 * len(self.sizes[0])
        names = np.concatenate([a + len(self.sizes[0]) * (np.diff(a_group, append=-1) != 0),
                                b + len(self.sizes[1]) * (np.diff(b_group, append=-1) != 0) + first_b])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        tokens = list(map(self.names.__getitem__, names[order].tolist()))
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        return ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends)]


load_aligner = lru_cache(maxsize=1)(Aligner)


def _rows(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.values())], [*schema])


def _spark(schema: dict[str, pa.DataType]) -> StructType:
    return from_arrow_schema(pa.schema(list(schema.items())))


def _split(batches, size: int):
    """Cut long texts into byte ranges; an edge in the same word as the last one is skipped."""
    for batch in batches:
        for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = split_words(text)
            ends = np.cumsum([1 + len(word.encode()) for word in words])
            edges = np.arange(size, ends[-1], size)
            across, first = np.unique(np.searchsorted(ends, edges), return_index=True)
            cuts = [(words[word], int(ends[word - 1]) if word else 0, edge)
                    for word, edge in zip(across.tolist(), edges[first].tolist())]
            starts, none = [0, *(across + 1)], (None, None, None)
            yield _rows(RANGES, [
                (row, doc_id, part, " ".join(words[start:end]) if start < end else None, *left, *right)
                for part, (start, end, left, right) in enumerate(
                    zip(starts, [*across, len(words)], [none, *cuts], [*cuts, none]))])


def _align(batches, a_path: str, b_path: str):
    aligner = load_aligner(a_path, b_path)
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // BATCH_BYTES, prepend=-1)).tolist()
        for start, end in zip(bounds, [*bounds[1:], batch.num_rows]):
            rows = list(zip(*(column.to_pylist() for column in batch.slice(start, end - start).columns)))
            out = []
            for (row, doc_id, part, text, *edges), found in zip(rows, aligner.align([r[3] for r in rows])):
                left, left_at, left_edge, right, right_at, right_edge = edges
                pieces = [Fragment() if part else BOUNDARY]
                if left is not None:
                    pieces.append(aligner.open_word(left, left_at, left_edge, left_at + LONGEST))
                pieces.append(found)
                if right is not None:
                    pieces.append(aligner.open_word(right, right_at, 0, right_edge))
                lost = None in pieces
                out.append((row, doc_id, part, rows[0][0], lost, *(BOUNDARY if lost else reduce(join, pieces))))
            yield _rows(FRAGMENTS, out)


def _fold(key: tuple[pa.Scalar, ...], ranges: pa.Table) -> pa.Table:
    """Join neighbouring ranges of one document, in order."""
    columns = ranges.sort_by("part").select(["row", "doc_id", "lost", *Fragment._fields])
    rows = list(zip(*(column.to_pylist() for column in columns.columns)))
    lost = any(r[2] for r in rows)
    whole = BOUNDARY if lost else reduce(join, (Fragment(*r[3:10], *(np.array(x, np.int64) for x in r[10:]))
                                                for r in rows))
    row, doc_id = rows[0][:2]
    return pa.Table.from_batches([_rows(FRAGMENTS, [(row, doc_id, key[1].as_py(), row, lost, *whole)])])


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align byte-level BPE tokens (a) with SentencePiece tokens (b) of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Both tokenizers see the
    text with a space before it.  A null or empty text, and one whose bytes the tokens
    do not give back, has no tokens.  Repeated rows are aligned alike, and an empty table
    gives no rows.  Texts over ``RANGE_BYTES`` are cut into ranges that different tasks
    encode.

    Returns doc_id, n_a, n_b, n_groups, groups (for example ``17,4|9;3|1,2``: ids of a and
    of b per group), links (distinct pairs of overlapping tokens, a << 32 | b), times (how
    often the document has each) and batch (documents with the same number were aligned
    together).
    """
    align, fragments = partial(_align, a_path=a_path, b_path=b_path), _spark(FRAGMENTS)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.nullif("text", F.lit("")).alias("text"))
    long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))
    whole = rows.where(~long).select("row", "doc_id", F.lit(0).cast("long").alias("part"), "text", *(
        F.lit(None).cast(field.dataType).alias(field.name) for field in _spark(RANGES)[4:]))
    ranges = stored(rows.where(long).mapInArrow(partial(_split, size=RANGE_BYTES), _spark(RANGES))
                    .repartition("row", "part").mapInArrow(align, fragments), "token-ranges")
    while ranges.agg(F.max("part")).first()[0]:
        ranges = stored(ranges.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("above"))
                        .applyInArrow(_fold, fragments), "token-ranges")
    return (whole.mapInArrow(align, fragments).union(ranges)
            .select("doc_id", "n_a", "n_b", "n_groups", F.rtrim("groups", F.lit(";")).alias("groups"),
                    "links", "times", "batch"))


def _look_up(aligned: pa.Table, known: pa.Table) -> pa.Table:
    """Replace each document's links by their number and what is known of them."""
    pairs = known["link"].to_numpy()
    order = np.argsort(pairs)
    at = np.searchsorted(pairs[order], pc.list_flatten(aligned["links"]).to_numpy())
    times = pc.list_flatten(aligned["times"]).to_numpy()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(aligned["links"]).to_numpy())]).astype(np.int64)
    out = aligned.drop_columns(["links", "times", "batch"]).append_column("n_links", pa.array(_sums(times, bounds)))
    for name, column in (("n_best", "best"), ("count_sum", "documents")):
        values = known[column].to_numpy()[order][at]
        out = out.append_column(name, pa.array(_sums(values * times, bounds)))
    return out


def count_links(aligned: DataFrame) -> DataFrame:
    """Judge every document's links by the number of documents that have them.

    ``aligned`` is what ``align_tokens`` returns, read from a stored table; other columns
    are kept.  Links are counted per batch before they are shuffled, and each batch looks
    its own links up, so no table of all links has to fit into one task.

    Replaces links, times and batch by n_links (overlapping token pairs), n_best (those
    that no other link of the same a token exceeds in documents) and count_sum (documents
    that have the link, summed over all links).
    """
    per_batch = stored(aligned.select("batch", F.explode("links").alias("link"))
                       .groupBy("batch", "link").agg(F.count(F.lit(1)).alias("documents")), "token-links")
    totals = (per_batch.groupBy("link").agg(F.sum("documents").alias("documents"))
              .withColumn("a", F.shiftright("link", 32)))
    most = totals.groupBy("a").agg(F.max("documents").alias("most"))
    judged = totals.join(most, "a").select("link", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))
    known = per_batch.select("batch", "link").join(judged, "link")
    schema = StructType([f for f in aligned.schema if f.name not in ("links", "times", "batch")])
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(_look_up, schema)


def run_token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align the whole ``documents`` table; groups are returned as checksums."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                           f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                       "groups_sha256")

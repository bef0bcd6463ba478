"""Unigram encoding and decoding with the pieces of a SentencePiece vocabulary.

The best segmentation of a text has the largest sum of piece log scores.  It is found
by dynamic programming over the text's bytes, with the pieces in a double-array trie.
Characters that no piece covers become their UTF-8 bytes.  Pieces write a leading space
as a marker; here the marker is kept as a space byte, so a marker character in a text
stays itself and decoding gives back the exact text.

No piece has a space after another character, so a text's best segmentation is that of
its words, each with the spaces before it.  Words repeat; each new one is solved once,
many at a time.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

MARKER = "▁"
CACHED_WORDS = 1_000_000
_WORDS = re.compile(rb" +[^ ]*")


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes by id (None for control pieces), log scores, and the id of each byte."""

    pieces: list[bytes | None]
    scores: np.ndarray
    byte_ids: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read pieces from a model file.

    Merge-based vocabularies store ranks instead of log probabilities.  Word frequencies
    fall about as one over the rank, so a piece of rank r scores -log(r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        text, scored = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
        ordinary = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces.append(text.replace(MARKER, " ").encode() if ordinary else None)
        scores.append(-np.log(min(-scored, model.get_piece_size()) + 1) if ordinary else 0.0)
    return Vocabulary(pieces, np.array(scores), byte_ids)


class DoubleArrayTrie:
    """A trie in two arrays: the child of state s for byte b is base[s] + b, if check says s."""

    def __init__(self, pieces: list[bytes | None]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, piece in enumerate(pieces):
            if piece:
                node = 0
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                ends.setdefault(node, number)
        size = 2 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.piece = np.full(size, -1, np.int32)
        self.check[0] = -2
        free, roomy, todo = 1, 1, [(0, 0)]
        while todo:
            node, state = todo.pop()
            if node in ends:
                self.piece[state] = ends[node]
            if not children[node]:
                continue
            labels = np.array(sorted(children[node]))
            # Single children fill gaps from the left; families go where room is left.
            if len(labels) == 1:
                while free < labels[0] or self.check[free] != -1:
                    free += 1
                start = free - int(labels[0])
            else:
                start = roomy
                while (self.check[start + labels] != -1).any():
                    start += 1
                    if start + 256 >= len(self.check):
                        self._grow()
                roomy = start
            if start + 512 >= len(self.check):
                self._grow()
            self.base[state] = start
            self.check[start + labels] = state
            todo += [(children[node][b], start + b) for b in labels.tolist()]

    def _grow(self) -> None:
        more = len(self.check)
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
        self.piece = np.concatenate([self.piece, np.full(more, -1, np.int32)])


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.trie = vocabulary, DoubleArrayTrie(vocabulary.pieces)
        self.unknown = float(vocabulary.scores.min()) - 10
        self.longest = max(len(p) for p in vocabulary.pieces if p)
        self.known: dict[bytes, bytes] = {}

    def solve(self, words: list[bytes]) -> list[bytes]:
        """Ids of the best segmentation of every word."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        start = 0
        while start < len(order):
            width = len(words[order[start]])
            stop = start
            # Words of similar length are solved together, about a megabyte at a time.
            while stop < len(order) and len(words[order[stop]]) <= width * 5 // 4 + 1 \
                    and (stop - start) * len(words[order[stop]]) < 1 << 20:
                stop += 1
            stop = max(stop, start + 1)
            for i, ids in zip(order[start:stop], self._solve_similar([words[i] for i in order[start:stop]])):
                out[i] = ids
            start = stop
        return out

    def _solve_similar(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        text = text.reshape(len(words), width).astype(np.int32)
        best = np.full((width + 1, len(words)), -np.inf)
        best[0] = 0
        came = np.zeros((width + 1, len(words)), np.int32)
        by = np.full((width + 1, len(words)), -1, np.int32)
        base, check, piece = self.trie.base, self.trie.check, self.trie.piece
        for at in range(width):
            rows = np.flatnonzero((best[at] > -np.inf) & (lengths > at))
            if not len(rows):
                continue
            lead = text[rows, at]
            step = 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
            self._offer(best, came, by, at, np.minimum(at + step, lengths[rows]), rows, self.unknown, -1)
            state = np.zeros(len(rows), np.int32)
            for end in range(at + 1, min(at + self.longest, width) + 1):
                after = base[state] + text[rows, end - 1]
                alive = (check[after] == state) & (lengths[rows] >= end)
                rows, state = rows[alive], after[alive]
                if not len(rows):
                    break
                whole = piece[state] >= 0
                if whole.any():
                    found = piece[state[whole]]
                    self._offer(best, came, by, at, end, rows[whole], self.vocabulary.scores[found], found)
        return [self._trace(word, came[:, i], by[:, i]) for i, word in enumerate(words)]

    @staticmethod
    def _offer(best, came, by, at, end, rows, score, found) -> None:
        """Keep a way to reach ``end`` where it beats the best one so far."""
        total = best[at, rows] + score
        better = total > best[end, rows]
        end = end[better] if isinstance(end, np.ndarray) else end
        best[end, rows[better]] = total[better]
        came[end, rows[better]] = at
        by[end, rows[better]] = found[better] if isinstance(found, np.ndarray) else found

    def _trace(self, word: bytes, came: np.ndarray, by: np.ndarray) -> bytes:
        at, ids = len(word), []
        while at:
            before = int(came[at])
            if by[at] >= 0:
                ids.append(int(by[at]))
            else:
                ids += [int(self.vocabulary.byte_ids[b]) for b in reversed(word[before:at])]
            at = before
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of every text; a text starts with a marker, as if a space came before it."""
        split = [_WORDS.findall(b" " + text) if b"  " in text or text[:1] == b" " or text[-1:] == b" "
                 else [b" " + w for w in text.split(b" ")] if text else [] for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.solve(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class PieceDecoder:
    """Turns little-endian 32-bit ids back into texts; needs no trie."""

    def __init__(self, vocabulary: Vocabulary):
        byte_of = {int(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.shown = [byte_of.get(i, piece or b"") for i, piece in enumerate(vocabulary.pieces)]

    def decode(self, ids: bytes) -> bytes:
        """The text that ``ids`` encode."""
        return b"".join(map(self.shown.__getitem__, np.frombuffer(ids, "<i4").tolist()))[1:]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> PieceEncoder:
    """One encoder per model file and worker process."""
    return PieceEncoder(load_vocabulary(path))


@lru_cache(maxsize=1)
def load_decoder(path: str) -> PieceDecoder:
    """One decoder per model file and worker process."""
    return PieceDecoder(load_vocabulary(path))


def _lists(values: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), "<i4")))


def _encode(batches, model: str):
    encoder = load_encoder(model)
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            rows = batch.slice(at, 128)
            ids = encoder.encode([t or b"" for t in rows.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids)], ["doc_id", "ids"])


def _decode(batches, model: str):
    decoder = load_decoder(model)
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            rows = batch.slice(at, 128)
            texts = [decoder.decode(ids.values.to_numpy().astype("<i4").tobytes()) for ids in rows.column(1)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text with the pieces of the ``model`` file.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts have
    no ids.  Repeated rows are encoded alike.  Returns doc_id and ids.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        partial(_encode, model=model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Turn ``ids`` back into texts; returns doc_id, ids and text (empty for no ids)."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, model=model), "doc_id long, ids array<int>, text binary").withColumn(
        "text", F.col("text").cast("string"))


def run_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table with the piece vocabulary in ``folder``, and decode it.

    Returns doc_id, ids and the text that the ids give back.
    """
    model = f"{folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return decode_pieces(encode_pieces(read_table(spark, root, "documents"), model), model)

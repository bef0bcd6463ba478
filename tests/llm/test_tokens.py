"""Tokenization, token files, piece encoding, packing and sharding on small odd tables."""

import itertools
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordercraft.llm.byte_bpe import load_byte_encoder
from ordercraft.llm.packing import _SumIndex, pack_documents, plan_sequences
from ordercraft.llm.pieces import decode_pieces, encode_pieces, load_encoder, run_pieces
from ordercraft.llm.sharding import _Ranges, shard_documents
from ordercraft.llm.token_files import read_token_files, token_index, write_token_files
from ordercraft.llm.wordcache import load_encoder as load_word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"
PIECES = f"{FOLDER}/piece_bpe_32k.model"
TEXTS = ["", " x", "x ", "a  b", "\n\nfoo", "foo\n", "foo\nBar, baz.", "<|endoftext|> x", "it's don't 123 45",
         "ΑΣ ΟΔΟΣ", "a\tb c", "İx é é", "a\r\nb", "Hello, HELLO!! hello***", "a\tb\nc\td\n\n",
         "\0", "café x"]


def whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_fast_encoders_give_the_tokenizers_ids():
    texts = [*TEXTS, "x" * 3_000, " " * 300_000 + "x", "déjà vu ÀÉ größte Straße ﬁ ǅ", "naïve日本 résumé, a_b"]
    assert [load_byte_encoder(BYTES).encode(t) for t in texts] == whole(BYTES, texts)
    for _ in range(2):
        found = [np.frombuffer(i, "<u4").tolist() for i in load_word_encoder(WORDS).encode(texts)]
        assert found == whole(WORDS, texts)


def test_token_files_round_trip(spark, odd_docs, no_docs):
    path = tempfile.mkdtemp(prefix="token-files-", dir="/tmp") + "/ids"
    write_token_files(odd_docs, path, WORDS)
    rows = sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    ids = [i + [2] for i in whole(WORDS, [t for _, t in rows])]
    starts = np.cumsum([0] + [len(i) for i in ids])
    found = sorted(tuple(r) for r in token_index(spark, path).collect())
    assert found == [(row[0], int(start), len(i), zlib.crc32(np.array(i, "<u4").tobytes()))
                     for row, start, i in zip(rows, starts, ids)]
    one = read_token_files(spark, path).where("doc_id = 5").first()
    assert one["ids"] == ids[5] and one["n_tokens"] == len(ids[5])
    write_token_files(no_docs, path + "-none", WORDS)
    assert token_index(spark, path + "-none").count() == 0


def test_pieces_round_trip(odd_docs, no_docs):
    encoded = encode_pieces(odd_docs, PIECES)
    texts = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, PIECES).collect()}
    assert texts == {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert encode_pieces(no_docs, PIECES).count() == 0


def test_whole_table_is_encoded_and_decoded(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    rows = run_pieces(spark, scratch, FOLDER).collect()
    ids = {r["doc_id"]: r["ids"] for r in encode_pieces(odd_docs, PIECES).collect()}
    assert sorted((r["doc_id"], r["text"]) for r in rows) == sorted(
        (r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    assert all(r["ids"] == ids[r["doc_id"]] for r in rows)


def test_pieces_have_the_best_score():
    encoder = load_encoder(PIECES)
    scores = {p: s for p, s in zip(encoder.vocabulary.pieces, encoder.vocabulary.scores) if p}
    for word in [b" internationalization", b" the", b"  x", b" unbelievably-good", " größer".encode()]:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max((best[at] + scores[word[at:end]] for at in range(end) if word[at:end] in scores),
                            default=-np.inf)
        ids = np.frombuffer(encoder.solve([word])[0], "<i4")
        assert sum(encoder.vocabulary.scores[i] for i in ids) == pytest.approx(best[-1])


def test_plans_use_every_piece_once():
    draw = np.random.RandomState(5)
    for tokens in (8, 64, 256):
        histogram = dict(Counter((draw.randint(1, tokens + 1, 3000) ** 2 // tokens + 1).clip(1, tokens).tolist()))
        plan = plan_sequences(histogram, tokens)
        used = Counter()
        for combination, times in plan:
            assert sum(combination) <= tokens and times > 0
            for length in combination:
                used[length] += times
        assert used == histogram
        least = -(-sum(n * c for n, c in histogram.items()) // tokens)
        assert sum(times for _, times in plan) <= least * 1.02 + 1


def test_packed_pieces(odd_docs, no_docs):
    rows = pack_documents(odd_docs, BYTES, tokens=512).collect()
    ids = dict(zip([r["doc_id"] for r in odd_docs.collect()],
                   [i + [0] for i in whole(BYTES, [r["text"] or "" for r in odd_docs.collect()])]))
    sequences = defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r["length"] == 512 or r["piece"] == 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r["length"] for r in rows) == sum(len(ids[r["doc_id"]]) for r in odd_docs.collect())
    assert pack_documents(no_docs, BYTES).count() == 0


def test_smallest_capacity():
    """The search over groups finds what trying every capacity finds."""
    draw = np.random.RandomState(2)
    for _ in range(200):
        sizes = draw.randint(1, 50, draw.randint(1, 30)).tolist()
        shards = int(draw.randint(1, 9))
        ranges = _Ranges([(i, 64, s, True) for i, s in enumerate(sizes)])

        def needed(capacity):
            count, room = 0, 0
            for s in sizes:
                if s > room:
                    count, room = count + 1, capacity
                room -= s
            return count if max(sizes) <= capacity else shards + 1

        capacity, unclear = ranges.smallest_capacity(shards)
        assert capacity >= max(sizes) and needed(capacity) <= shards and not unclear
        assert capacity == -(-sum(sizes) // shards) or needed(capacity - 1) > shards
        cuts = [0, *(len(sizes) if c is None else c for c in ranges.cuts(shards, capacity)), len(sizes)]
        assert all(sum(sizes[a:b]) <= capacity for a, b in zip(cuts, cuts[1:]))


def test_shards(odd_docs, no_docs):
    rows = shard_documents(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    slots = defaultdict(list)
    by_text = defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        by_text[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert shard_documents(no_docs).count() == 0


def test_sums_of_lengths_are_found_whenever_they_exist():
    draw = random.Random(8)
    for _ in range(300):
        counts = np.array([0] + [draw.choice([0, 0, 1, 2]) for _ in range(24)])
        index = _SumIndex(counts)
        while counts.any():
            held = int(draw.choice(np.flatnonzero(counts)))
            lengths = np.repeat(np.arange(25), counts).tolist()
            lengths.remove(held)
            rest = draw.randrange(1, 25)
            exists = any(sum(c) == rest for n in (1, 2, 3) for c in itertools.combinations(lengths, n))
            found = index.find(rest, held)
            assert (found is not None) == exists
            for length in found or ():
                lengths.remove(length)
            assert not found or sum(found) == rest
            counts[held] -= 1

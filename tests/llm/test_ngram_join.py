"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from ordercraft.llm.components import connected_components
from ordercraft.llm.ngram_join import index_entries, ngram_join, parity_sketch
from ordercraft.llm.wordhash import mix


def shingles(text, width):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def components(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def near_copies(seed):
    """Invented texts of all lengths, many with a few words changed."""
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([1, 3, 4, 6, 9, 15, 40, 120]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(400)}"
            texts.append(" ".join(copy).title() if draw.random() < 0.3 else " ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, width, percent):
    texts = near_copies(width)
    found = ngram_join(spark.createDataFrame(texts, "doc_id long, text string"), width, percent)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == components(texts, width, percent)


def test_linked_sets_share_an_entry():
    """Sets that differ as much as the threshold allows still meet, small sets included."""
    draw = np.random.RandomState(3)
    linked = 0
    for size in [*range(6, 60), 150, 400] * 8:
        base = np.unique(mix(draw.randint(0, 2**62, size).astype(np.uint64)))
        gone, new = draw.randint(0, size // 7 + 2, 2)
        other = np.unique(np.append(base[gone:], mix(draw.randint(0, 2**62, new).astype(np.uint64))))
        common, union = len(base) - gone, len(base) + new
        flipped = (parity_sketch(base) ^ parity_sketch(other)).view(np.uint64)
        assert np.bitwise_count(flipped).sum() <= gone + new
        if 100 * common >= 85 * union and gone + new:
            linked += 1
            assert set(index_entries(base, 85).tolist()) & set(index_entries(other, 85).tolist())
    assert linked > 100


def test_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r["component_id"] for r in ngram_join(odd_docs).collect()}
    assert ngram_join(odd_docs).count() == odd_docs.count()
    assert [found[i] for i in range(4)] == [0, 1, 2, 3]
    assert found[10] == 9
    assert ngram_join(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 99)], "u long, v long")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {99: 90}


def test_copies_in_many_partitions(spark):
    """A set that repeats in every partition forms one class, and its near copies still join it."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words)] * 40 + [" ".join(words[1:])] * 20 + [" ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join(docs).collect()}
    assert found == {i: 0 for i in range(60)} | {60: 60}

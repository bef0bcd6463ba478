"""Source mixing: targets, gap filling against all selections, and odd rows."""

import itertools
import random

import numpy as np
import pytest

from ordercraft.llm.mixing import fill_budget, mix_sources, source_targets


def test_gap_is_filled_as_well_as_any_selection_could():
    rng = random.Random(3)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 40), rng.randint(1, 5))))
        counts = np.array([rng.randint(1, 4) for _ in lengths])
        budget = rng.randint(0, int(lengths @ counts) - 1)
        share = [int(c) * budget // int(lengths @ counts) for c in counts]
        taken = fill_budget(lengths, counts, budget)
        assert all(s <= t <= c for s, t, c in zip(share, taken, counts))
        best = min(abs(int(lengths @ np.array(chosen)) - budget) for chosen in itertools.product(
            *(range(s, int(c) + 1) for s, c in zip(share, counts))))
        assert abs(int(lengths @ taken) - budget) == best


def test_large_budgets_are_met_exactly():
    rng = np.random.default_rng(5)
    lengths = np.unique(rng.integers(1, 20_000, 3_000))
    counts = rng.integers(1, 1_000, len(lengths))
    budget = int(lengths @ counts) // 3
    taken = fill_budget(lengths, counts, budget)
    assert int(lengths @ taken) == budget and (taken <= counts).all() and (taken >= 0).all()


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out again and again what full sources cannot take."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    full = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        total = sum(w for i, w in enumerate(weight) if i not in full)
        target = [most * n if i in full else left * weight[i] / total for i, n in enumerate(sizes)]
        above = {i for i, n in enumerate(sizes) if i not in full and target[i] > most * n}
        if not above:
            return target
        full |= above


def test_targets_stop_at_three_times_the_source(spark):
    for sizes in ([10, 1000, 30, 5000, 0, 70], [7], [1, 1, 1, 1], [100, 1]):
        names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
        rows = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long"))
        found = [r["target"] for r in rows.orderBy("place").collect()]
        assert found == pytest.approx(expected_targets(sizes))


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 2, 5, 30, 31, 400]), rng.choice(["a", "a", "a", "b", "c", "é", None]))
            for i in range(800)] + [(900 + i, "copy of one text", "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", "é", None):
        part = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in part) == part[0]["source_size"]
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= max(r["size"] for r in part) / 2 + 0.5
    assert all(r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0) for r in found)
    assert sorted(found, key=str) == sorted(mix_sources(docs.coalesce(1)).collect(), key=str)


def test_odd_rows(odd_docs, no_docs):
    found = mix_sources(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sum(r["taken"] for r in found) == sum(r["size"] for r in found)
    assert mix_sources(no_docs).count() == 0
    assert {r["taken"] for r in mix_sources(odd_docs.where("doc_id < 4")).collect()} == {0}

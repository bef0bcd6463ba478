"""Periodic runs against a search of all stretches and periods."""

import random

import numpy as np
import pytest

from ordercraft.llm.periodic_runs import find_periodic_runs, periodic_runs, summarize_runs


def all_runs(words, least_words=24, least_repeats=3):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                if length >= max(least_words, least_repeats * period):
                    found.setdefault((start, length), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def invented(seed):
    """Words from a tiny vocabulary with repeats inside repeats."""
    rng = random.Random(seed)
    words = []
    while len(words) < 400:
        part = [rng.randint(0, 2) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 33, 60]))]
        if words and rng.random() < 0.3:
            part = words[-rng.randint(1, min(len(words), 90)):]
        words += part * rng.choice([1, 1, 3, 4, 12]) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("least_words,least_repeats", [(24, 3), (10, 4), (2, 3), (40, 5)])
def test_finds_the_same_runs_as_a_search_of_all_periods(least_words, least_repeats):
    for seed in range(60):
        words = invented(seed)
        found = periodic_runs(np.array(words, np.uint64), least_words, least_repeats)
        assert found == all_runs(words, least_words, least_repeats), seed


def test_a_single_repeated_word_takes_little_time():
    assert periodic_runs(np.zeros(1_000_000, np.uint64)) == [(0, 1_000_000, 1)]


def test_documents_keep_one_period(spark, odd_docs, no_docs):
    found = {r["doc_id"]: r for r in find_periodic_runs(odd_docs).collect()}
    assert [tuple(run) for run in found[11]["runs"]] == [(0, 20_000, 1)] and found[11]["collapsed"] == "w"
    assert found[0]["collapsed"] == "" and found[0]["n_words"] == 0 and found[3]["runs"] == []
    assert found[6]["collapsed"] == "a b c"
    assert find_periodic_runs(odd_docs).count() == odd_docs.count()
    assert find_periodic_runs(no_docs).count() == 0


def test_summary_prefers_most_repeats_then_the_first(spark):
    text = " ".join(["a b c"] * 10 + ["x"] + ["d e f"] * 10 + ["y"] + ["g h"] * 12)
    row = summarize_runs(find_periodic_runs(spark.createDataFrame([(1, text), (2, "one")], "doc_id long, text string")))
    one, none = sorted(row.collect())
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (3, 62, 24, 2, 12000)
    assert none["n_runs"] == 0 and none["start"] is None and none["exponent_milli"] is None
    assert none["runs_sha256"].startswith("e3b0c442")

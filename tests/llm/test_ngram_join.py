"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import ngram_join


def shingles(text, words=4):
    found = (text or "").lower().split()
    if not found:
        return frozenset()
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1)))


def brute_force(rows, percent=85):
    """``doc_id``, size and component by comparing every pair of documents."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}

    def top(x):
        while component[x] != x:
            x = component[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return sorted((doc_id, len(sets[doc_id]), top(doc_id)) for doc_id in sets)


def made_up_corpus(seed):
    """Near copies at all distances, and unrelated texts around one common passage."""
    draw = random.Random(seed)

    def word():
        return f"w{draw.randrange(4000)}"

    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 6, 9, 30, 200]))]
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy[draw.randrange(3) :]))
    for extra in range(60):
        texts.append(" ".join([word() for _ in range(extra // 3)] + passage + [word() for _ in range(extra // 4)]))
    return texts


@pytest.mark.parametrize("frequent", [3, 50])
def test_groups_match_all_pairs(spark, frequent):
    texts = made_up_corpus(frequent)
    texts += [None, "", " \n", "a b", "A  B", "a b c", "a b c d", texts[0], texts[0].upper()]
    rows = list(enumerate(texts, 10))
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, size int, node string")
    found = ngram_join.similar_groups(table.repartition(5), frequent=frequent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


@pytest.mark.parametrize("frequent", [0, 4, 1_000])
def test_similar_sets_share_a_key(frequent):
    """Holds for sets of all sizes, also across the borders between groupings."""
    draw = np.random.default_rng(frequent)
    for size in [6, 7, 20, 63, 64, 75, 127, 128, 150, 500, 1_030, 5_000]:
        for _ in range(15):
            common = draw.integers(1, 1 << 63, size, np.uint64)
            spare = draw.integers(0, size * 15 // 100 + 1)
            added = draw.integers(1, 1 << 63, (100 * (size - spare)) // 85 - size, np.uint64)
            first, second = np.unique(common), np.unique(np.concatenate([common[spare:], added]))
            assert 100 * len(np.intersect1d(first, second)) >= 85 * len(np.union1d(first, second))
            # Every token is in other sets as well, and its count is the same for both.
            (keys, before), (others, others_before) = [
                ngram_join.lookup_keys(len(s), (s % np.uint64(9)).astype(np.int64) + 2, s, 85, frequent) for s in (first, second)
            ]
            _, at, other_at = np.intersect1d(keys, others, return_indices=True)
            most = np.minimum(len(first) - before[at], len(second) - others_before[other_at])
            assert (100 * most >= 85 * (len(first) + len(second) - most)).any()


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (5, text), (None, text), (4, text + " "), (6, None)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(5, 7, 4), (5, 7, 4), (None, 7, None), (4, 7, 4), (6, 0, 6)], key=repr
    )
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

"""Phrases against plain counting of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import phrase_filter, phrases


def brute_force(rows, min_count, most):
    """The result by counting tuples of words and exact integer arithmetic."""
    found, totals = {}, Counter()
    for lang, text in ((lang if lang is not None else "und", text) for lang, text in rows):
        counts = found.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        n = totals[lang]
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in frequent.items():
            inner = {p[s : s + k] for k in range(2, len(p)) for s in range(len(p) - k + 1)}
            covered |= {q for q in inner if a >= frequent[q]}
        scored = []
        for p in frequent.keys() - covered:
            a = frequent[p]
            parts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(parts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words", [50, 1 << 21])
def test_phrases_match_plain_counting(spark, monkeypatch, shard_words):
    draw = random.Random(4)
    words = ["the", "The", "of", "new", "york", "élan", "É", "a-b", "x y", "\x1cz", "ß"]
    rows = [
        (draw.choice(["en", "fr", None, ""]), "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", "\r\n"]) for w in draw.choices(words, k=40)))
        for _ in range(120)
    ]
    rows += [("en", "new york city hall is in new york city hall. " * 9), ("en", "a a a a a a " * 20), ("en", None), ("en", " .")]
    table = spark.createDataFrame([(lang, text, 1, "n") for lang, text in rows], "lang string, text string, id int, phrase string")
    # Also with many ranges of n-grams, and with a vocabulary too large to be sent to all tasks.
    monkeypatch.setattr(phrases, "SENT_BYTES", shard_words)
    monkeypatch.setattr(phrases, "RANGE_WORDS", shard_words * 4)
    found = phrases.collocations(table.repartition(3), min_count=6, most=300).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 6, 300)


def test_no_frequent_phrase_gives_no_rows(spark):
    schema = "lang string, text string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b c")], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a, " * 200)], schema)).count() == 0


@pytest.mark.parametrize(("length", "id_bits"), [(2, 3), (2, 32), (5, 12), (5, 13), (3, 31), (5, 20), (4, 1)])
@pytest.mark.parametrize("range_bits", [0, 1])
def test_filters_give_back_what_they_count(length, id_bits, range_bits):
    draw = np.random.default_rng(length * id_bits)
    packing = phrase_filter.Packing(length, id_bits)
    ids = [draw.integers(0, 1 << id_bits, 3_000, np.uint64) for _ in range(length)]
    columns = packing.pack(ids)
    assert all((a == b).all() for a, b in zip(packing.unpack(columns), ids, strict=True))
    order, first = phrase_filter.ascending(columns)
    counts = np.diff(np.append(first, len(order))) + draw.choice([0, 1, 254, 70_000], len(first))
    distinct = [column[order[first]] for column in columns]
    ranges = distinct[0] >> np.uint64(packing.widths[0] - range_bits) if range_bits else np.zeros(len(first), np.uint64)
    for number in range(1 << range_bits):
        here = ranges == number
        made = phrase_filter.Filter.build(packing, range_bits, [column[here] for column in distinct], counts[here])
        back, times = made.entries(packing, range_bits, number)
        assert all((a == b[here]).all() for a, b in zip(back, distinct, strict=True))
        assert (times == counts[here]).all()

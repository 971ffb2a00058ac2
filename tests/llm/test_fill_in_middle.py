"""Texts rearranged for filling in the middle, against cuts found by a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tessera.llm import fill_in_middle as fim


def expected(doc_id, text):
    """The rearranged text by its definition, with a list of all tokens."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_defined_and_can_be_restored(spark):
    draw = random.Random(5)
    pieces = ["word", "Ünï", " ", "\n", "😀", "a", "42", "<", "P>", "\x00", "-", "longerword"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "x", "a <P> b", "<S>", "<M", "word " * 40_000, "z" * 100_000, "same", "same"]
    rows = [(k, text, "clash", 7) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int").repartition(3)
    found = {row.doc_id: row for row in fim.fill_in_middle(table).collect()}
    assert len(found) == len(texts)
    for doc_id, text, *_ in rows:
        row = found[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(doc_id, text)
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {row.form for row in found.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("shape", ["even", "steps", "random", "single"])
def test_rank_index_gives_every_offset(shape):
    steps = {
        "even": np.full(5_000, 3),
        "steps": np.repeat([1, 400, 2, 90_000, 1], 700),
        "random": np.random.default_rng(3).integers(1, 60, 20_000),
        "single": np.array([1]),
    }[shape]
    offsets = np.concatenate([[0], np.cumsum(steps)])
    index = fim.RankIndex.fit(offsets)
    assert len(index.slopes) < max(2, len(offsets) / 50)
    assert [index.offset(rank) for rank in range(len(offsets))] == offsets.tolist()


def test_an_empty_table_gives_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

"""Word statistics: golden cases, brute-force comparisons and laws."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import text as X
from tessera.plans.jobs import run_word_count, run_word_length
from tessera.session import scratch_path
from tessera.sinks.files import read_count_lines

DELIMS = re.compile(r"[ \t\n\r.,:;!?*(){}\[\]]+")

# made-up corpus with punctuation, non-ASCII words, an empty line and a null
CORPUS = [(1, "p/a.txt", "Hello, world! hello (world)"), (2, "p/a.txt", "don't re-use a_b 3.14"),
          (3, "p/b.txt", "привет café"), (4, "p/b.txt", ""), (5, "p/c.txt", None), (6, "p/b.txt", "world world Hello")]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(CORPUS, "line_id bigint, path string, line string")


def words_of(s):
    return [w for w in DELIMS.split(s or "") if w]


def test_word_count_golden(lines):
    first_three = lines.where("line_id <= 5")
    got = {r.word: r.n for r in X.word_count(first_three).collect()}
    assert got == {"14": 1, "3": 1, "Hello": 1, "a_b": 1, "café": 1, "don't": 1, "hello": 1, "re-use": 1, "world": 2, "привет": 1}


def test_length_histogram_golden(lines):
    got = {r.word_length: r.n for r in X.word_length_histogram(lines.where("line_id <= 5")).collect()}
    assert got == {1: 2, 2: 2, 3: 4, 5: 4}


def test_bigrams_and_cooccurrence_brute_force(lines):
    rows = [(lid, words_of(t)) for lid, _, t in CORPUS]
    bigrams = collections.Counter(p for _, ws in rows for p in zip(ws, ws[1:]))
    got = {(r.first, r.second): r.n for r in X.bigram_count(lines).collect()}
    assert got == dict(bigrams)
    co = collections.Counter()
    for _, ws in rows:
        c = collections.Counter(ws)
        for a in c:
            for b in c:
                co[(a, b)] += c[a] * c[b]
    got = {(r.word1, r.word2): r.n for r in X.cooccurrence(lines).collect()}
    assert got == dict(co)


def test_per_path_document_frequency_top_k(lines):
    per = {(r.path, r.word): r.n for r in X.word_count_by(lines, "path").collect()}
    assert per[("p/b.txt", "world")] == 2 and per[("p/a.txt", "world")] == 2
    df = {r.word: (r.docs, r.n) for r in X.document_frequency(lines, "path").collect()}
    assert df["world"] == (2, 4) and df["Hello"] == (2, 2)
    top = X.top_words(X.word_count(lines), 3).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "world", 4), (2, "Hello", 2), (3, "14", 1)]


def test_larger_corpora_are_counted_by_more_tasks(spark):
    lines = spark.range(600).select(F.concat(F.lit("p/"), F.col("id") % 60).alias("path"), F.lit("one two two").alias("line"))
    counts = X.word_count_per_document(lines, task_characters=300)
    rows = counts.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.path, r.word, r.n) for r in rows) == sorted((f"p/{k}", w, n) for k in range(60) for w, n in (("one", 10), ("two", 20)))
    assert max(collections.Counter(r.task for r in rows).values()) <= 24


def test_byte_order_ranks(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    ranked = X.dense_rank_by(X.word_count(lines), "word", parts=5).collect()
    by_ord = [r.word for r in sorted(ranked, key=lambda r: r.ord)]
    assert by_ord == sorted(by_ord, key=lambda w: w.encode("utf-8"))
    assert sorted(r.ord for r in ranked) == list(range(1, len(ranked) + 1))


def test_term_document_matrix(lines):
    rows = X.term_document_matrix(lines, "path").collect()
    paths = sorted({p for _, p, _ in CORPUS}, key=lambda p: p.encode())
    words = sorted({w for _, _, t in CORPUS for w in words_of(t)}, key=lambda w: w.encode())
    for r in rows:
        assert paths[r.i] == r.path and words[r.j] == r.word and r.v > 0
    assert sum(r.v for r in rows) == sum(len(words_of(t)) for _, _, t in CORPUS)


def test_estimates_on_real_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = X.word_count(lines)
    distinct, total = exact.count(), exact.agg(F.sum("n")).first()[0]
    est = X.distinct_words_estimate(lines).first()
    assert est.words == total and abs(est.distinct_words - distinct) <= 0.05 * distinct
    hh = {r.word: r.n_est for r in X.heavy_hitters(lines, 0.001).collect()}
    for r in exact.collect():
        if r.n >= 0.001 * total:
            assert abs(hh[r.word] - r.n) <= 0.0001 * total
        if r.n < 0.0005 * total:
            assert r.word not in hh


def test_count_jobs_write_ordered_lines(spark, lines):
    out = scratch_path(spark, "test-word-count")
    run_word_count(lines, out, parts=3)
    files = sorted(f for f in os.listdir(out.replace("file:", "")) if f.startswith("part-"))
    written = []
    for f in files:
        with open(os.path.join(out.replace("file:", ""), f), encoding="utf-8") as fh:
            written += fh.read().splitlines()
    keys = [w.split("\t")[0] for w in written]
    assert keys == sorted(keys, key=lambda w: w.encode("utf-8"))
    back = {r.word: r.n for r in read_count_lines(spark, out, "word").collect()}
    assert back == {r.word: r.n for r in X.word_count(lines).collect()}
    with pytest.raises(Exception):
        run_word_count(lines, out)
    out2 = scratch_path(spark, "test-word-length")
    run_word_length(lines, out2)
    assert [r.word_length for r in read_count_lines(spark, out2, "word_length", "int").collect()] == sorted(
        r.word_length for r in X.word_length_histogram(lines).collect()
    )

"""The word index: its content, and what a lookup has to read."""

from __future__ import annotations

from pathlib import Path

from tessera.operators import text as X
from tessera.plans import word_index as W


def test_index_lists_each_line_once(spark, tmp_path):
    rows = [("c/a", 1, "x y x"), ("c/a", 1, "x y x"), ("c/a", 10, "x"), ("c/a", 9, "X, y"), ("c/b", 2, "y z"), ("c/b", 3, None)]
    W.write_index(spark.createDataFrame(rows, "path string, line_no int, line string"), str(tmp_path / "index"), buckets=3)
    found = {(r.word, r.path): r.lines for r in W.read_index(spark, str(tmp_path / "index")).collect()}
    assert found == {("x", "c/a"): [1, 10], ("y", "c/a"): [1, 9], ("X", "c/a"): [9], ("y z", "c/b"): [2]}


def test_lookup_reads_a_small_part(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    out = tmp_path / "index"
    W.write_index(lines, str(out))
    index = W.read_index(spark, str(out))
    frequencies = {r.word: r.docs for r in X.document_frequency(lines).collect()}
    assert {r.word: r.n for r in index.groupBy("word").count().withColumnRenamed("count", "n").collect()} == frequencies

    word = max(frequencies, key=frequencies.get)
    found = W.look_up(spark, str(out), word)
    assert sorted(map(tuple, found.collect())) == sorted((r.path, r.lines) for r in index.where(index.word == word).collect())
    plan = found._jdf.queryExecution().toString()
    partitions = plan.split("PartitionFilters: [")[1].split("PushedFilters: ")[0]
    assert "bucket" in partitions and f"EqualTo(word,{word})" in plan
    # Only this folder is opened, for all files with rows lie in it.
    (opened,) = {Path(r[0].removeprefix("file:")).parent for r in found.selectExpr("input_file_name()").distinct().collect()}
    size = sum(f.stat().st_size for f in opened.glob("*.parquet"))
    assert size < 0.05 * sum(f.stat().st_size for f in out.rglob("*.parquet"))
    assert W.look_up(spark, str(out), "no such word").count() == 0


def test_postings_shuffle_lines_and_not_words(spark):
    lines = spark.createDataFrame([("c/a", 1, "x y")], "path string, line_no int, line string")
    plan = W.postings(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("Generate")

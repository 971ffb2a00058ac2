"""Jobs from a folder of delivered files to output folders."""

from __future__ import annotations

import pytest

from tessera.plans.jobs import read_candle_job_output, run_candle_files, run_word_files


def test_candles_of_delivered_files(spark, tmp_path):
    # Made-up deliveries with a quote mark, numbers that are none, and fields to be ignored.
    (tmp_path / "in" / "day1").mkdir(parents=True)
    (tmp_path / "in" / "day2").mkdir()
    (tmp_path / "in" / "day1" / "a.csv").write_text(
        'symbol,board,moment,deal_id,price,volume\nA"B,",20250203100000000,1,10.25,5\nA"B,F,20250203101500000,2,NaN,5\n'
        'A"B,F,20250203103000000,n/a,99,5\nA"B,F,20250203105959999,4,11.5,5,more\n'
    )
    (tmp_path / "in" / "day2" / "b.csv").write_text("symbol,board,moment,deal_id,price\nC,S,20250204170000000,5,n/a\nC,S,,6,7\nC,S,20250204175900000,7,7\n")
    out, report = str(tmp_path / "out"), str(tmp_path / "unreadable")
    for _ in range(2):  # the second run replaces what the first one wrote
        job = run_candle_files(spark, str(tmp_path / "in"), out, report)
    assert job.rejected == 2
    assert sorted(map(tuple, read_candle_job_output(spark, out).collect())) == [
        ('A"B', "20250203100000000", "10.3", "11.5", "10.3", "11.5"),
        ("C", "20250204170000000", "7.0", "7.0", "7.0", "7.0"),
    ]
    lines = sorted(r.value.split("\t") for r in spark.read.text(report).collect())
    assert [(file.rsplit("/", 2)[1:], fields) for file, fields in lines] == [
        (["day1", "a.csv"], 'A"B,F,20250203103000000,n/a,99'),
        (["day2", "b.csv"], "C,S,20250204170000000,5,n/a"),
    ]


def test_both_text_jobs_over_a_folder(spark, tmp_path):
    (tmp_path / "in" / "shelf").mkdir(parents=True)
    (tmp_path / "in" / "one.txt").write_text('b "a" café\n\nb\n', encoding="utf-8")
    (tmp_path / "in" / "shelf" / "two.txt").write_text("B: b b", encoding="utf-8")
    words, lengths = str(tmp_path / "words"), str(tmp_path / "lengths")
    run_word_files(spark, str(tmp_path / "in"), words, lengths)

    def written(folder):
        return [line for part in sorted((tmp_path / folder).glob("part-*")) for line in part.read_text("utf-8").splitlines()]

    assert written("words") == ['"a"\t1', "B\t1", "b\t2", "b b\t1", "café\t1"]
    assert written("lengths") == ["1\t6", "3\t1"]
    with pytest.raises(FileExistsError, match="lengths"):
        run_word_files(spark, str(tmp_path / "in"), str(tmp_path / "fresh"), lengths)
    assert not (tmp_path / "fresh").exists()

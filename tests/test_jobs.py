"""Jobs over tables of requests and settings: what is refused, and what a second run leaves."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from tessera.operators import candles as C
from tessera.operators.generate import MatrixRequest, quota
from tessera.plans import jobs
from tessera.plans.jobs import run_candles_per_config, run_generate
from tessera.session import scratch_path


def test_generator_job_replaces_all_requests(spark, tmp_path):
    out = tmp_path / "out"
    request = MatrixRequest(9, 5, sparsity=0.3, bands=2, draw_key=4, spec_id=1, tag="A")
    run_generate(spark, [request, dataclasses.replace(request, spec_id=2)], str(out))
    cells = run_generate(spark, [dataclasses.replace(request, float_format="%.2e")], str(out)).collect()
    assert sorted(p.name for p in out.iterdir() if p.is_dir()) == ["1"]
    assert [sum(a <= r.i < b for r in cells) for a, b in ((0, 4), (4, 9))] == [quota(20, 0.3), quota(25, 0.3)]
    written = sorted(r.value for r in spark.read.text(f"{out}/1/data").collect())
    assert written == sorted(f"A\t{r.i}\t{r.j}\t{r.v:.2e}" for r in cells)
    with pytest.raises(ValueError, match="bands"):
        run_generate(spark, [dataclasses.replace(request, bands=0)], str(out))
    assert (out / "1").exists()


def test_settings_without_parts_are_written_in_one(spark, tmp_path):
    trades = spark.createDataFrame(
        [("AB", "20250203100000000", 1, 5.0), ("AB", "20250203120000000", 2, 6.0)], "symbol string, moment string, deal_id bigint, price double"
    )
    settings = spark.createDataFrame(
        [(1, 3_600_000, ".*", None, None, "1000", "1800", 0), (2, 0, ".*", None, None, "1000", "1800", 1), (3, 60_000, "(", None, None, "1000", "1800", 1)],
        "config_id bigint, width_ms bigint, securities string, date_from string, date_to string, time_from string, time_to string, num_reducers int",
    )
    report = run_candles_per_config(trades, settings, str(tmp_path / "out"))
    assert sorted(map(tuple, report.refused.collect())) == [(2, "width"), (3, "securities")]
    assert spark.read.parquet(report.out).where("config_id = 1").count() == 2
    assert len(list((tmp_path / "out" / "config_id=1").glob("*.parquet"))) == 1


def test_trades_of_many_settings_are_dealt_out_in_small_shares(spark, monkeypatch):
    # made-up trades of 40 instruments in a single partition, and two settings that keep all of them
    rows = [(f"AB{k}", "20250203100000000", k, 1.0 + k) for k in range(40)]
    trades = spark.createDataFrame(rows, "symbol string, moment string, deal_id bigint, price double").coalesce(1)
    settings = [(k, 3_600_000 * k, ".*", None, None, "1000", "1800", 1) for k in (1, 2)]
    names = "config_id bigint, width_ms bigint, securities string, date_from string, date_to string, time_from string, time_to string, num_reducers int"
    dealt, whole = [], C.candles_for_configs
    monkeypatch.setattr(C, "candles_for_configs", lambda kept, specs: dealt.append(kept) or whole(kept, specs))
    out = scratch_path(spark, "test-settings")
    jobs.run_candles_per_config(trades, spark.createDataFrame(settings, names), out, task_trades=5)
    assert spark.read.parquet(out).count() == 80
    assert max(r["count"] for r in dealt[0].groupBy(F.spark_partition_id()).count().collect()) < 20

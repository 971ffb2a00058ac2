"""Joins that split frequent keys."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tessera.operators.joins import spread_join


def test_a_frequent_key_is_split_over_tasks_and_rows_stay_the_same(spark):
    left = spark.range(400).select(F.when(F.col("id") < 300, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = spark.range(500).select(F.when(F.col("id") < 250, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("b"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spread_join(left, right, "k", block_rows=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plain = left.join(right, "k").collect()
    assert sorted((r.k, r.a, r.b) for r in rows) == sorted((r.k, r.a, r.b) for r in plain)
    per_task = collections.Counter(r.task for r in rows if r.k == 7)
    assert len(per_task) >= 6 and max(per_task.values()) < 300 * 250 / 2


def test_more_pairs_are_made_by_more_tasks(spark):
    side = spark.range(2_000).select((F.col("id") % 200).alias("k"), F.col("id").alias("a"))
    rows = spread_join(side, side.withColumnRenamed("a", "b"), "k", task_pairs=1_000)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 20_000 and max(per_task) <= 5_000


def test_null_keys_and_empty_sides_give_no_rows(spark):
    rows = spark.createDataFrame([(None, 1), (1, None)], "k int, a int")
    other = rows.withColumnRenamed("a", "b")
    assert [tuple(r) for r in spread_join(rows, other, "k", block_rows=0.5).collect()] == [(1, None, None)]
    assert spread_join(rows.limit(0), other, "k").count() == 0

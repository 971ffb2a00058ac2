"""A join whose frequent keys are worked on by several tasks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that either side brings to a task, about, once the key is split.
BLOCK_ROWS = 2_000
#: Pairs that a task makes, about.
TASK_PAIRS = 4_000_000
#: Tasks that make them, at most.
MOST_TASKS = 10_000


def spread_join(left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Inner join on ``key`` that splits the keys with more than ``block_rows²`` pairs.

    Adaptive execution splits a join by the size of its input, but a few thousand rows of
    one key already make millions of pairs. Here the rows of such a key are dealt into
    blocks on both sides, and every pair of blocks meets under a join key of its own. A row
    is copied once for every block of the other side, which is little beside the pairs it
    makes. Other keys join as usual. The rows of the result are those of a plain join.

    All pairs are counted first, and dealt to as many tasks as they need at ``task_pairs``
    each. What a task then adds up takes the same memory however large the input is.
    """
    counts = left.groupBy(key).agg(F.count("*").alias("_lefts")).join(
        right.groupBy(key).agg(F.count("*").alias("_rights")), key
    )
    hot = counts.where(F.col("_lefts") * F.col("_rights") > block_rows**2).select(
        key, *[F.ceil(F.col(n) / block_rows).alias(n) for n in ("_lefts", "_rights")]
    )

    def dealt(side: DataFrame, own: str, other: str, own_block: str, other_block: str) -> DataFrame:
        # By a hash of the row, so that a task that runs again deals its rows alike.
        block: Column = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1)))
        copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
        return side.join(hot, key, "left").select(*side.columns, block.alias(own_block), F.explode(copies).alias(other_block))

    lefts = dealt(left, "_lefts", "_rights", "_left_block", "_right_block")
    rights = dealt(right, "_rights", "_lefts", "_right_block", "_left_block")
    keys = [key, "_left_block", "_right_block"]
    pairs = counts.agg(F.sum(F.col("_lefts").cast("double") * F.col("_rights"))).first()[0] or 0
    tasks = min(math.ceil(pairs / task_pairs), MOST_TASKS)
    if tasks > 1:
        # Spark shuffles once more, to its usual number of tasks, what comes straight from this; a renamed column prevents that.
        lefts, rights = (side.repartition(tasks, *keys).withColumnRenamed(key, "_key") for side in (lefts, rights))
        keys[0] = "_key"
    return lefts.join(rights, keys).withColumnRenamed(keys[0], key).drop("_left_block", "_right_block")

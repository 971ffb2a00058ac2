"""Session helpers: table loading and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job state.

    This is the session's checkpoint directory (``spark.checkpoint.dir``), which
    every executor can reach. A local session that has none uses a folder beside its
    warehouse; on a cluster that folder may lie on one machine, so the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used between iterations of loops so that plans stay small and a lost
    executor only recomputes from the last checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_pass(df: DataFrame, folder: str, number: int) -> DataFrame:
    """Write ``df``, the result of one pass of a loop, below ``folder`` and return it as read back.

    For loops that join their own results: a checkpoint keeps Spark's estimate of the size,
    which such a join squares, until after some passes that number alone fills the memory of
    the driver. Written files have their true size. A pass replaces the one two before it,
    so only the result of the pass before may still be read. Take ``folder`` from :func:`scratch_path`.
    """
    path = f"{folder}/{number % 2}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

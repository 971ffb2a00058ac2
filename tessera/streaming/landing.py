"""Landing trade files as they arrive, one micro-batch at a time.

Each micro-batch is landed like a batch of :func:`tessera.plans.landing.land_trades`
under a batch name derived from the micro-batch id, so a replay rewrites the
same partitions. The stream's checkpoint records which files were read, so
every file is applied once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.landing import land_trade_batches, mark_finished


def start_trade_landing_stream(raw_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Land every micro-batch of raw trade rows into the typed table under ``root``."""

    def land(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.withColumn("batch", F.lit(f"stream-{int(batch_id):012d}")).persist()
        try:
            land_trade_batches(rows, root)
            mark_finished(rows.groupBy("batch").agg(F.count_distinct("src_file").alias("files")), root)
        finally:
            rows.unpersist()

    return (
        raw_stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import text as X
from tessera.streaming.tables import latest_versions, write_versions


def start_word_count_stream(
    line_stream: DataFrame, table: str, checkpoint: str, text: str = "line", available_now: bool = True
) -> StreamingQuery:
    """Keep ``word, n`` current in the versioned ``table`` as lines arrive.

    Counts live in the state store (one row per distinct word); each
    micro-batch writes only the words whose count changed.
    """
    counts = X.word_count(line_stream, text)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_versions(df, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current ``word, n`` of a table fed by :func:`start_word_count_stream`."""
    return latest_versions(spark, table, ["word"], ["n"])

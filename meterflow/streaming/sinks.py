"""Streaming sinks with exactly-once results across stops and restarts.

Two kinds:

* Row outputs (cleaned trips, the quarantine, late deliveries) use Spark's
  Parquet file sink.  It records every committed micro-batch under the output
  folder, and readers of that folder see only committed files, so a batch re-run
  after a failure never shows twice.

* Running aggregates (the summary tables) keep their state in the query's
  checkpoint and replace one ordinary table with the whole result after each
  micro-batch, so a batch that runs again leaves the same table.  Groups are
  bounded by months and zones, not by rows, so the table stays small however many
  trips arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterflow.sources.files import path_exists

# Run until every file present at start is processed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the rows of a stateless stream to Parquet files at ``path``.

    While the stream runs, :func:`~meterflow.sources.files.unsorted_writes` spares
    its tasks sorting their rows by ``partition_by``.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(path)


def start_summary(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the table at ``path`` equal to a streaming aggregate.

    The table is replaced after each micro-batch.  It belongs to this query
    alone, and what lay there before is lost.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, _: rows.write.mode("overwrite").parquet(path))
    )
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written to ``path`` so far, columns in ``schema`` order;
    empty if nothing has arrived yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish;
    raise its error if it failed."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise err
    return query

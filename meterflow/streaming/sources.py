"""Streaming sources: raw trips and late deliveries as files arrive.

A file stream watches a landing folder and takes each new file once; the
files already taken are recorded in the query's checkpoint, so a restarted
query resumes with the first file it has not committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.schemas import BRONZE_TRIPS
from meterflow.sources.files import _fs

# Files of one micro-batch, unless a job names another number; a backlog is
# taken in several batches.
FILES_PER_TRIGGER = 1000


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as it is.  A single file is turned into a glob that
    matches exactly that file name (``parent/{name}``), since the stream
    source lists a folder or a glob, not a bare file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = os.path.split(path.rstrip("/"))
        return os.path.join(parent, "{" + name + "}")
    return path


def _reader(spark: SparkSession, schema: StructType, max_files_per_trigger: int | None):
    files = max_files_per_trigger or FILES_PER_TRIGGER
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(files))


def trip_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = BRONZE_TRIPS,
) -> DataFrame:
    """Raw trips arriving as Parquet files under ``path``, read with the
    declared raw schema (``year`` and ``month`` are columns of the files)."""
    return _reader(spark, schema, max_files_per_trigger).parquet(stream_path(spark, path))


def delivery_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """A late delivery arriving as Parquet files under ``path``, read with
    the delivering system's own types (``schema``, by default the schema of
    the files present when the stream is defined); conform it before use."""
    watched = stream_path(spark, path)
    if schema is None:
        schema = spark.read.parquet(watched).schema
    return _reader(spark, schema, max_files_per_trigger).parquet(watched)

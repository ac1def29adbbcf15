"""Exact de-duplication by sorting documents by content.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space; a NULL text counts as empty.  Splitters
sampled by Spark deal the normalised texts out by range, each partition is
sorted (spilling to disk where needed), so equal texts lie side by side, and
every text is compared in full with its neighbour.

A text with more copies than a fair share of one partition would pile up in
one task.  Such texts are found first by counting digests, which needs 32
bytes per document and is summed before it is shuffled.  There are fewer of
them than partitions, so their smallest ids are broadcast and their copies
skip the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import WHITE_SPACE, shuffle_partitions, table, whole_text

#: Characters of a text that take part in choosing the range splitters.
SPLITTER_CHARS = 32


def _content() -> Column:
    return F.regexp_replace(whole_text(), WHITE_SPACE, " ")


def exact_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``keep_id`` (the smallest id with
    an equal text), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` of the normalised text.

    An id that is repeated with the same text is kept on each of its rows;
    rows without an id are kept only if no equal text has one.  An empty
    table gives no rows.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    parts = shuffle_partitions(documents.sparkSession)
    rows = documents.select("doc_id", _content().alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))

    fair_share = documents.count() / parts
    frequent = (
        rows.groupBy("digest")
        .agg(F.min("doc_id").alias("frequent_id"), F.count(F.lit(1)).alias("frequent_size"))
        .where(F.col("frequent_size") > max(1.0, fair_share))
    )
    rare = F.col("frequent_size").isNull()
    dealt = (
        rows.join(F.broadcast(frequent), "digest", "left")
        .withColumn("head", F.when(rare, F.substring("content", 1, SPLITTER_CHARS)).otherwise(""))
        .withColumn("spread", F.when(rare, F.xxhash64("content")).otherwise(F.xxhash64("doc_id")))
        .withColumn("content", F.when(rare, F.col("content")))
        .repartitionByRange(parts, "head", "spread")
    )
    by_content = Window.partitionBy("head", "spread").orderBy("content", "doc_id")
    differs = ~F.col("content").eqNullSafe(F.lag("content").over(by_content))
    runs = dealt.withColumn("differs", differs.cast("int")).withColumn("run", F.sum("differs").over(by_content))
    same = Window.partitionBy("head", "spread", "run")
    return (
        runs.drop("content")
        .withColumn("keep_id", F.coalesce("frequent_id", F.min("doc_id").over(same)))
        .withColumn("group_size", F.coalesce("frequent_size", F.count(F.lit(1)).over(same)))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text, the one with the smallest id,
    with all its columns.  A row without an id stays only if no equal text has
    one.  Different texts that share an id all stay."""

    def text_and_id(digest: Column) -> Column:
        return F.concat_ws(":", digest, "doc_id").alias("text_and_id")  # without an id, the digest alone

    kept = exact_groups(documents).where("kept").select(text_and_id(F.col("text_sha256"))).distinct()
    rows = documents.select(text_and_id(F.sha2(_content(), 256)), F.struct("*").alias("row"))
    return rows.dropDuplicates(["text_and_id"]).join(kept, "text_and_id", "left_semi").select("row.*")


def documents_exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return exact_groups(table(spark, folder, "documents"))

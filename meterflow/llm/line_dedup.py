"""Dropping the lines that a site repeats on its pages.

Pages are grouped by host.  For each line the share of the host's pages that
hold it is taken, and lines above a limit (menus, notices, footers) are
dropped from that host's pages.  A line on a single page is never dropped,
however few pages its host has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import stored, table
from meterflow.llm.web import page_lines, url_host

#: A line on more than this share of a host's pages is boilerplate.
MOST_SHARE = 0.2


def repeated_lines(pages: DataFrame, most_share: float = MOST_SHARE) -> DataFrame:
    """Per ``host`` the hashes of its boilerplate ``lines``.

    ``pages`` has ``host`` and ``lines``.  A page counts once for a line that
    it repeats.  Counts are summed before they are shuffled, so neither a host
    nor a line with very many pages gathers in one task.  A host has at most
    ``1 / most_share`` times as many such lines as an average page has lines,
    which bounds the arrays.
    """
    held = pages.where("host != ''").select("host", F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))).alias("lines"))
    totals = held.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = held.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.where("n > 1")
        .join(totals, "host")
        .where(F.col("n") > F.col("pages") * most_share)
        .groupBy("host")
        .agg(F.collect_list("line").alias("repeated"))
    )


def drop_repeated_lines(pages: DataFrame, **options) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``n_lines``, ``n_dropped``
    and the remaining ``text``.

    Pages without a host keep all lines; a NULL page has none and an empty
    text.  Columns besides ``page_id``, ``url`` and ``html`` are ignored.

    The lines are read out of the pages once and stored.  The boilerplate is
    stored too, so that Spark knows its size when it chooses the join.
    """
    read = stored(pages.select("page_id", url_host().alias("host"), page_lines().alias("lines")), "page-lines")
    found = read.join(stored(repeated_lines(read, **options), "repeated-lines"), "host", "left")
    repeated = F.coalesce("repeated", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(repeated, F.xxhash64(line)))
    return found.withColumn("kept", kept).select(
        "page_id",
        "host",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def pages_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each page without the lines its site repeats."""
    return drop_repeated_lines(table(spark, folder, "pages"))

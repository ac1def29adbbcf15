"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` with ``least``: the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` is tied to one ``b`` only, which is tied to none."""
    ends = links.select("a", F.lit(1).alias("tied")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("tied")))
    nodes = ends.groupBy("a").agg(F.sum("tied").alias("ties"), F.min("tied").alias("only_tied"))
    return nodes.agg(F.count(F.when(F.col("ties") > F.col("only_tied"), 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: ``node`` and ``component``, the smallest
    node that it is connected with.

    ``links`` has ``a`` and ``b``.  In turns, every node ties its larger
    neighbours, then its smaller ones, to the smallest it knows; chains become
    stars in a few rounds.  Minima are taken before the shuffle and joined
    back, so that a node with very many links isn't one task's work.  Each
    round is written to shared storage, and none follows once all are stars.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _smallest_neighbour(larger.where("a != b").distinct())
        tied = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smaller.select("a", F.col("least").alias("b"))
        )
        links = stored(tied.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

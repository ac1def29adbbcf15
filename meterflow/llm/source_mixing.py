"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Targets follow the weights and
add up to the words there are; a source's target stops at ``max_repeats``
times its own size and the excess goes to the others by weight.

Within a source, each document is expected ``target / size`` times.  The
documents are put in order of size, their expected copies are summed up, one
random offset is added, and a document is emitted once for each whole number
its stretch of the sum crosses.  As neighbours are about equally long, the
words taken come close to the target.

The running sum never needs a source in one task: documents are numbered
within small blocks of one source and size class, and only the blocks'
totals are summed per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import WORD, shuffle_partitions, table, whole_text

#: Weights of the sources in code point order, NULL last, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MAX_REPEATS = 3
#: Size classes per doubling of the document size.
CLASSES_PER_DOUBLING = 8
SEED = 0


def word_count(column: str = "text") -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source its size, weight and target; ``sizes`` has one row per
    source with ``source`` and ``source_size``.

    Sources fill up in the order of limit over weight.  The first whose fair
    part of what is left lies under its limit fixes the level for all later
    ones, so running sums over the few source rows give every target.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1))
    everything = Window.partitionBy()
    fill = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left_over") / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mix_copies(
    documents: DataFrame,
    size: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (the input row as a struct, so its columns clash with
    nothing), ``size`` (words, unless ``size`` says otherwise),
    ``source_size``, ``target`` and ``copies``.  NULL is a source of its own.
    Empty documents weigh nothing but are sampled like others; a source
    without any words has target 0 and is not taken.  The same input and seed
    give the same mix.
    """
    parts = shuffle_partitions(documents.sparkSession)
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
        (word_count() if size is None else size).alias("size"),
    )
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)
    rows = rows.withColumn("size_class", size_class).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(parts // 4 + 1))
    )
    source, block = ["unnamed", "name"], ["unnamed", "name", "size_class", "block"]
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        blocks.groupBy(*source)
        .agg(F.sum("words").alias("source_size"))
        .select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size"),
        weights,
        max_repeats,
    ).select(
        F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target"
    )
    ahead = Window.partitionBy(*source).orderBy("size_class", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.withColumn("start", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
        .drop("n", "words")
        .join(targets, source)
    )
    # One offset in [0, 1) per source, fixed by the seed.
    offset = F.pmod(F.xxhash64(F.lit(seed), "unnamed", "name"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*block).orderBy("size", "id"))
    rate = F.least(F.lit(float(max_repeats)), F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    return (
        rows.join(starts, block)
        .withColumn("place", place)
        .withColumn("rate", rate)
        .withColumn("offset", offset)
        .withColumn(
            "copies",
            F.floor(F.col("place") * F.col("rate") + F.col("offset"))
            - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset")),
        )
        .withColumn("copies", F.least("copies", F.lit(max_repeats)).cast("long"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its
    columns."""
    taken = mix_copies(documents, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def documents_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("words"))
    return mix_copies(sized, size=F.col("words")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "row.source",
    )

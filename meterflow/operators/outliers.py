"""Extremes and percentiles of raw distance, total amount and duration.

Used to choose cleaning limits.  The approximate profiles are single
aggregates with quantile sketches (partial sketches per task, merged once).
The exact profile never sorts all values in one task: it counts each
distinct value, splits the distinct values into ordered ranges, computes
running counts inside each range in parallel, and offsets them by the counts
of the ranges before it.  Every step is a distributed aggregate or a window
partitioned by range; only the range boundaries (a few hundred numbers)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import duration_minutes

# Measures profiled, as (output prefix, raw expression); duration is whole
# minutes from pickup to dropoff, negative when reversed.
def _measures() -> list[tuple[str, Column]]:
    return [
        ("distance", F.col("trip_distance").cast("double")),
        ("total", F.col("total_amount").cast("double")),
        ("duration", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")),
    ]


# Percentiles reported per measure, in column order.
PROFILE_PERCENTS = {
    "distance": (50, 95, 99),
    "total": (50, 95, 99),
    "duration": (99,),
}

_PCT_NAME = {50: "median", 95: "p95", 99: "p99"}

# Distinct values per range when the exact percentiles are computed.
EXACT_RANGES = 256


def _columns(name: str, percents: tuple[int, ...]) -> list[str]:
    return [f"min_{name}", *[f"{_PCT_NAME[p]}_{name}" for p in percents], f"max_{name}"]


def _typed(name: str, c: Column) -> Column:
    return c.cast("long") if name == "duration" else c.cast("double")


def outlier_profile_approx(
    bronze: DataFrame,
    percents: dict[str, tuple[int, ...]] = PROFILE_PERCENTS,
    accuracy: int = 10_000,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Exact extremes and approximate percentiles, optionally per group.

    One sketch per measure holds all its percentiles (the array form of
    ``percentile_approx``); its rank error is at most ``1 / accuracy`` of
    the non-NULL count.
    """
    named = dict(_measures())
    aggs = []
    for name, pcts in percents.items():
        x = named[name]
        aggs.append(_typed(name, F.min(x)).alias(f"min_{name}"))
        if pcts:
            sketch = F.percentile_approx(x, [p / 100 for p in pcts], accuracy)
            for i, p in enumerate(pcts):
                aggs.append(_typed(name, sketch[i]).alias(f"{_PCT_NAME[p]}_{name}"))
        aggs.append(_typed(name, F.max(x)).alias(f"max_{name}"))
    grouped = bronze.groupBy(*by) if by else bronze
    out = grouped.agg(*aggs)
    cols = [*by, *[c for n, p in percents.items() for c in _columns(n, p)]]
    return out.select(*cols)


# The per-month profile reports the median and p99 of distance and total and
# only the p99 of duration, without its extremes.
BY_MONTH_COLUMNS = [
    "year",
    "month",
    "min_distance",
    "median_distance",
    "p99_distance",
    "max_distance",
    "min_total",
    "median_total",
    "p99_total",
    "max_total",
    "p99_duration",
]


def outlier_profile_by_month(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate profile per file (year, month), one row per month."""
    prof = outlier_profile_approx(
        bronze,
        {"distance": (50, 99), "total": (50, 99), "duration": (99,)},
        accuracy,
        by=("year", "month"),
    )
    return prof.select(*BY_MONTH_COLUMNS)


def outlier_profile(
    bronze: DataFrame,
    percents: dict[str, tuple[int, ...]] = PROFILE_PERCENTS,
    ranges: int = EXACT_RANGES,
) -> DataFrame:
    """Exact extremes and discrete percentiles, in one row.

    The discrete percentile at ``p`` is the smallest present value ``v``
    such that at least ``p`` percent of the non-NULL values are ``<= v``
    (tested in integers: ``100 * count(<= v) >= p * n``).  All NULL on an
    empty table.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(n).alias("m"), x.cast("double").alias("v")) for n, x in _measures()])
    )
    values = bronze.select(entries.alias("e")).select("e.m", "e.v").filter(F.col("v").isNotNull())
    hist = values.groupBy("m", "v").agg(F.count(F.lit(1)).alias("c"))

    # Range boundaries per measure over its distinct values; the boundary
    # arrays are small and collected once.
    qs = [i / ranges for i in range(1, ranges)]
    bounds = {
        r["m"]: list(r["b"] or [])
        for r in hist.groupBy("m").agg(F.percentile_approx("v", qs, 10 * ranges).alias("b")).collect()
    }
    bucket = F.lit(0)
    for name, b in bounds.items():
        if b:
            arr = F.array(*[F.lit(float(x)) for x in b])
            k = F.size(F.filter(arr, lambda t: t < F.col("v")))
        else:
            k = F.lit(0)
        bucket = F.when(F.col("m") == F.lit(name), k).otherwise(bucket)
    hist = hist.withColumn("k", bucket)

    # Rows before each range, and rows per measure, over one row per range.
    per_range = hist.groupBy("m", "k").agg(F.sum("c").alias("range_rows"))
    order = Window.partitionBy("m").orderBy("k")
    offsets = per_range.select(
        "m",
        "k",
        F.coalesce(
            F.sum("range_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("range_rows").over(Window.partitionBy("m")).alias("n"),
    )
    running = hist.join(F.broadcast(offsets), ["m", "k"]).withColumn(
        "at_or_below",
        F.col("before") + F.sum("c").over(Window.partitionBy("m", "k").orderBy("v")),
    )

    aggs = []
    for name, pcts in percents.items():
        mine = F.col("m") == F.lit(name)
        aggs.append(_typed(name, F.min(F.when(mine, F.col("v")))).alias(f"min_{name}"))
        for p in pcts:
            reached = mine & (F.col("at_or_below") * F.lit(100) >= F.col("n") * F.lit(p))
            aggs.append(
                _typed(name, F.min(F.when(reached, F.col("v")))).alias(f"{_PCT_NAME[p]}_{name}")
            )
        aggs.append(_typed(name, F.max(F.when(mine, F.col("v")))).alias(f"max_{name}"))
    return running.agg(*aggs)


def zone_pair_duration_profile(bronze: DataFrame, limit_minutes: int = 180) -> DataFrame:
    """Trip durations per directed zone pair over all raw trips, to flag routes
    whose trips take implausibly long.

    Percentiles are approximate durations of the pair itself.  A NULL zone ID
    is a value of its own; trips without a duration count only in
    ``total_trips``.
    """
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    percentiles = F.percentile_approx("minutes", [0.5, 0.95, 0.99], 10_000)
    return (
        bronze.select("pulocationid", "dolocationid", minutes.alias("minutes"))
        .groupBy(F.col("pulocationid").alias("pickup_location_id"), F.col("dolocationid").alias("dropoff_location_id"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count("minutes").alias("timed_trips"),
            F.count_if(F.col("minutes") > limit_minutes).alias("over_limit_trips"),
            percentiles.alias("p"),
            F.max("minutes").alias("max_duration"),
        )
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "total_trips",
            "timed_trips",
            "over_limit_trips",
            *(F.col("p")[i].alias(f"{name}_duration") for i, name in enumerate(("median", "p95", "p99"))),
            "max_duration",
        )
    )

"""What trips from a zone are usually like, over any set of months.

Percentiles and distinct counts can't be added up from monthly figures.  So each
month and zone keeps sketches, which can be merged: quantile sketches of revenue,
duration and revenue per minute, and a distinct-count sketch of dropoff zones.
A period's answer comes from its months' sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches.  A percentile's rank is off by less than half a
#: percent of the trips in 99 of 100 cases, also after merging.
QUANTILE_K = 1000
#: Size of the distinct-count sketches (a power of two): counts are off by less
#: than 3 % in 99 of 100 cases, and hardly at all below a few hundred.
DISTINCT_LG_K = 14

MEASURES = {"total": "total_amount", "duration": "trip_duration_minutes", "revenue_per_minute": "revenue_per_minute"}
SHARES = {"median": 0.5, "p95": 0.95}


def _kind(name: str) -> str:
    return "bigint" if name == "duration" else "double"


def zone_month_sketches(silver: DataFrame) -> DataFrame:
    """One row of mergeable summaries per file month and pickup zone."""
    quantiles = [
        getattr(F, f"kll_sketch_agg_{_kind(name)}")(F.col(column).cast(_kind(name)), QUANTILE_K).alias(f"{name}_sketch")
        for name, column in MEASURES.items()
    ]
    return silver.groupBy("year", "month", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.hll_sketch_agg("dropoff_location_id", DISTINCT_LG_K).alias("dropoff_sketch"),
        *quantiles,
    )


def zone_period_profile(sketches: DataFrame) -> DataFrame:
    """Per period and pickup zone: trips, different dropoff zones, and median and
    95th percentile of each measure.

    Every month counts in four periods: itself (``2015-01``), its quarter
    (``2015-Q1``), its year, and ``all``.
    """
    quarter = F.ceil(F.col("month").cast("int") / 3).cast("string")
    periods = F.array(
        F.concat_ws("-", "year", "month"), F.concat("year", F.lit("-Q"), quarter), F.col("year"), F.lit("all")
    )
    merged = (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "pickup_location_id")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("dropoff_sketch")).alias("dropoff_zones"),
            *(getattr(F, f"kll_merge_agg_{_kind(name)}")(f"{name}_sketch", QUANTILE_K).alias(f"{name}_sketch") for name in MEASURES),
        )
    )
    return merged.select(
        "period",
        "pickup_location_id",
        "total_trips",
        "dropoff_zones",
        *(
            getattr(F, f"kll_sketch_get_quantile_{_kind(name)}")(f"{name}_sketch", F.lit(share)).alias(f"{label}_{name}")
            for name in MEASURES
            for label, share in SHARES.items()
        ),
    )

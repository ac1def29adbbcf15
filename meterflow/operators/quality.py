"""Data-quality profiles of the raw and cleaned tables.

Each profile is one global aggregate, so Spark computes every count in a
single scan: partial aggregates per task, then one tiny final merge.
Conditional counts are ``sum(case when p then 1 else 0 end)``: a NULL
predicate counts as 0, and the sum is NULL on an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, DRY_RUN_SKIP, CleaningRules
from meterflow.functions.trip_columns import duration_minutes


def flag_count(p: Column) -> Column:
    """Rows where ``p`` is true; NULL on empty input."""
    return F.sum(F.when(p, F.lit(1)).otherwise(F.lit(0))).cast("long")


def row_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per (year, month) as stored, ordered by year then month."""
    return (
        df.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


MISSING_COLUMNS = [
    ("missing_pickup_datetime", "tpep_pickup_datetime"),
    ("missing_dropoff_datetime", "tpep_dropoff_datetime"),
    ("missing_pickup_location", "pulocationid"),
    ("missing_dropoff_location", "dolocationid"),
    ("missing_trip_distance", "trip_distance"),
    ("missing_fare", "fare_amount"),
    ("missing_tip", "tip_amount"),
    ("missing_total_amount", "total_amount"),
]


def missing_value_profile(bronze: DataFrame) -> DataFrame:
    """Row count and NULL counts of eight key raw columns."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[flag_count(F.col(c).isNull()).alias(name) for name, c in MISSING_COLUMNS],
    )


def invalid_value_profile(bronze: DataFrame) -> DataFrame:
    """Counts of four basic violations; one row may count in several."""
    return bronze.agg(
        flag_count(F.col("trip_distance") <= 0).alias("invalid_distance"),
        flag_count(F.col("fare_amount") < 0).alias("negative_fare"),
        flag_count(F.col("total_amount") <= 0).alias("invalid_total_amount"),
        flag_count(F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")).alias(
            "invalid_duration"
        ),
    )


def cleaning_impact(
    bronze: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    skip: tuple[str, ...] = DRY_RUN_SKIP,
) -> DataFrame:
    """Dry run of cleaning: rows that pass, and rows that fail, the rules.

    By default the positive-duration rule is left out, so sub-minute trips
    count as valid although the cleaned table drops them (``skip=()`` gives
    the exact forecast).  A row with NULL inputs and no failed rule is in
    neither count, so ``rejected_rows`` is counted, never subtracted.
    """
    p = rules.keep(skip=skip)
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        flag_count(p).alias("valid_rows"),
        flag_count(~p).alias("rejected_rows"),
    )


def silver_validation(silver: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Seven rule-violation counts over the cleaned table; all 0 when clean."""
    d, fare, tot = F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount")
    m = F.col("trip_duration_minutes")
    return silver.agg(
        flag_count(d <= rules.min_distance).alias("invalid_distance"),
        flag_count(d > rules.max_distance).alias("excessive_distance"),
        flag_count(fare < rules.min_fare).alias("negative_fare"),
        flag_count(tot <= rules.min_total).alias("invalid_total"),
        flag_count(tot > rules.max_total).alias("excessive_total"),
        flag_count(m <= rules.min_minutes).alias("invalid_duration"),
        flag_count(m > rules.max_minutes).alias("excessive_duration"),
    )


def zone_lookup_preview(zones: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` dictionary rows, unchanged, to confirm it loads."""
    return zones.limit(n)


def zone_key_uniqueness(zones: DataFrame) -> DataFrame:
    """Row count beside distinct non-NULL IDs; equal when IDs are unique."""
    return zones.agg(
        F.count(F.lit(1)).alias("total_zone_rows"),
        F.count_distinct("locationid").alias("unique_location_ids"),
    )


def raw_duration(bronze: DataFrame) -> Column:
    return duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


def layer_retention(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows in, cleaned rows kept and dropped, and the retention rate.

    The cleaned table is a filter of the raw one, so both counts come from
    one scan of the raw table (a row counts as kept exactly when every rule
    holds, as in the cleaned table).
    """
    per = _retention_counts(bronze.groupBy(), rules)
    return _retention_columns(per)


def layer_retention_by_month(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw versus cleaned row counts per file month, in one scan."""
    per = _retention_counts(bronze.groupBy("year", "month"), rules)
    return _retention_columns(per, ("year", "month"))


def layer_retention_tables(bronze: DataFrame, silver: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Retention between two stored tables: each side is tagged and the two
    are unioned and counted in one aggregate, with no join."""
    b = bronze.select(*by, F.lit(1).alias("_b"), F.lit(0).alias("_s"))
    s = silver.select(*by, F.lit(0).alias("_b"), F.lit(1).alias("_s"))
    per = b.unionByName(s).groupBy(*by).agg(
        F.sum("_b").cast("long").alias("bronze_rows"), F.sum("_s").cast("long").alias("silver_rows")
    )
    if not by:
        per = per.select(
            F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
            F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        )
    else:
        per = per.filter(F.col("bronze_rows") > 0)
    return _retention_columns(per, by)


def _retention_counts(grouped, rules: CleaningRules) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(rules.keep(), F.lit(1))).alias("silver_rows"),
    )


def _retention_columns(per: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return per.select(
        *by,
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"),
        F.try_divide(F.col("silver_rows").cast("double"), F.col("bronze_rows").cast("double")).alias(
            "retention_rate"
        ),
    )


def vendor_quality_profile(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per meter vendor: raw rows, rows kept by cleaning, the retention rate,
    and for each rule the rows that fail it.

    A row failing two rules counts under both; a rule left undecided by a
    NULL input counts nowhere.  One grouped aggregate over a handful of
    vendors: each task pre-aggregates its rows, so a vendor sending most
    of the trips never concentrates them in one task.
    """
    failed = [flag_count(~p).alias(f"failed_{name}") for name, p in rules.keep_predicates().items()]
    per_vendor = bronze.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        flag_count(rules.keep()).alias("kept_rows"),
        *failed,
    )
    return per_vendor.select(
        "vendorid",
        "raw_rows",
        "kept_rows",
        F.try_divide(F.col("kept_rows").cast("double"), F.col("raw_rows").cast("double")).alias(
            "retention_rate"
        ),
        *[f"failed_{name}" for name in rules.keep_predicates()],
    )


def passenger_count_profile(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw and kept rows per file month and driver-entered passenger count.

    The cleaning rules do not test passenger counts, so counts of 0 or 9
    pass into the cleaned table; this shows how many do.
    """
    return bronze.groupBy("year", "month", "passenger_count").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        flag_count(rules.keep()).alias("kept_rows"),
    )

"""Reports over the summary tables: ordered listings and top-k rankings.

Reports take the Gold tables as input, so they read a few thousand summary
rows instead of the trips.  Every top-k keeps its sort next to its limit so
Spark plans a ``TakeOrderedAndProject`` (a per-partition top-k, then a merge
of k rows per partition) instead of a full sort, and every sort breaks ties
on the grouping keys with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_report(monthly: DataFrame) -> DataFrame:
    """All monthly rows in calendar (year, month) order."""
    return monthly.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def zone_report(zone_perf: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` zone-month rows by month, then falling trip count.

    The limit is global, not per month.
    """
    return zone_perf.orderBy(
        F.asc_nulls_last("year"),
        F.asc_nulls_last("month"),
        F.desc_nulls_last("total_trips"),
        F.asc_nulls_last("pickup_location_id"),
        F.asc_nulls_last("pickup_borough"),
        F.asc_nulls_last("pickup_zone"),
    ).limit(n)


def top_pickup_zones(zone_perf: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup (borough, zone) names with most trips over all months.

    Names are grouped exactly as stored, so IDs that share a name merge.
    """
    per_name = zone_perf.groupBy("pickup_borough", "pickup_zone").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
    )
    return per_name.orderBy(
        F.desc_nulls_last("trips"),
        F.asc_nulls_last("pickup_borough"),
        F.asc_nulls_last("pickup_zone"),
    ).limit(n)


def strip_quotes(c) -> F.Column:
    """Remove every double-quote character (not only an outer pair)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit('"'), F.lit(""))


def top_revenue_routes(
    route_perf: DataFrame,
    min_trips: int = 1000,
    n: int = 10,
    exclude: tuple[str, ...] = ("N/A",),
) -> DataFrame:
    """The ``n`` highest-revenue zone-name routes with at least ``min_trips``.

    Quotes are removed from both names; a route with a NULL or excluded name
    at either end is dropped; IDs and months sharing a name pair are merged
    before the inclusive trip floor is applied.
    """
    named = route_perf.select(
        strip_quotes("pickup_zone").alias("pickup_zone"),
        strip_quotes("dropoff_zone").alias("dropoff_zone"),
        "total_trips",
        "total_revenue",
    )
    # `isin` is NULL on a NULL name, so the filter drops NULLs as well.
    kept = named.filter(
        ~F.col("pickup_zone").isin(*exclude) & ~F.col("dropoff_zone").isin(*exclude)
    )
    per_pair = kept.groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
    )
    return (
        per_pair.filter(F.col("trips") >= F.lit(min_trips))
        .orderBy(
            F.desc_nulls_last("revenue"),
            F.asc_nulls_last("pickup_zone"),
            F.asc_nulls_last("dropoff_zone"),
        )
        .limit(n)
    )


# Headline and trend reports ----------------------------------------------------

def _pct_change(now: str, before: str) -> F.Column:
    """100 * (now - before) / before; NULL when ``before`` is NULL or 0."""
    return F.try_divide(
        (F.col(now) - F.col(before)).cast("double") * F.lit(100.0),
        F.col(before).cast("double"),
    )


def kpi_summary(monthly: DataFrame) -> DataFrame:
    """Total trips, total revenue and revenue per trip over all months.

    Summing the monthly table equals summing the cleaned trips, since every
    cleaned trip lies in exactly one file month.
    """
    totals = monthly.agg(
        F.sum("total_trips").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast("double").alias("total_revenue"),
    )
    return totals.withColumn(
        "revenue_per_trip", F.try_divide(F.col("total_revenue"), F.col("total_trips"))
    )


def with_prior_year(df: DataFrame, within: list[str], measures: dict[str, str]) -> DataFrame:
    """``df`` with, per ``measures`` entry ``column -> prior_name``, the
    value of the row with the same ``within`` keys and a year one less.

    ``df`` holds one row per (year, *within), an already aggregated table,
    so the window partitions are small.  The previous row by year is
    taken with ``lag`` and used only when its year is exactly one less, so
    a missing year is never jumped over.  NULL keys form their own
    partition, as a NULL-safe match would pair them.
    """
    y = F.col("year").cast("int")
    w = Window.partitionBy(*within).orderBy(y.asc_nulls_first())
    prev = F.lag(F.struct(y.alias("y"), *[F.col(c).alias(c) for c in measures]), 1).over(w)
    hit = F.col("_prev.y") == y - F.lit(1)
    return (
        df.withColumn("_prev", prev)
        .withColumns({out: F.when(hit, F.col(f"_prev.{c}")) for c, out in measures.items()})
        .drop("_prev")
    )


_PRIOR = {"total_trips": "prior_trips", "total_revenue": "prior_revenue"}


def _changes() -> list[F.Column]:
    return [
        _pct_change("total_trips", "prior_trips").alias("trips_change_pct"),
        _pct_change("total_revenue", "prior_revenue").alias("revenue_change_pct"),
    ]


def yoy_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Each month beside the same month one year earlier (NULL when that
    month is absent), with percent changes."""
    j = with_prior_year(monthly.select("year", "month", "total_trips", "total_revenue"), ["month"], _PRIOR)
    return j.select(
        "year", "month", "total_trips", "total_revenue", "prior_trips", "prior_revenue", *_changes()
    )


def yoy_quarter_change(monthly: DataFrame) -> DataFrame:
    """Calendar quarters against the same quarter a year earlier, with the
    number of months present on each side."""
    q = monthly.withColumn(
        "quarter", (F.lit(1) + F.floor((F.col("month").cast("int") - 1) / 3)).cast("long")
    )
    per_q = q.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total_trips").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast("double").alias("total_revenue"),
    )
    j = with_prior_year(per_q, ["quarter"], {"months": "prior_months", **_PRIOR})
    return j.select(
        "year",
        "quarter",
        "months",
        "total_trips",
        "total_revenue",
        "prior_months",
        "prior_trips",
        "prior_revenue",
        *_changes(),
    )


def zone_yoy_change(zone_perf: DataFrame) -> DataFrame:
    """Each zone-month beside the same zone and month a year earlier; the
    NULL pickup ID group meets its own prior year."""
    keys = ["pickup_location_id", "pickup_borough", "pickup_zone"]
    j = with_prior_year(
        zone_perf.select("year", "month", *keys, "total_trips", "total_revenue"), ["month", *keys], _PRIOR
    )
    return j.select(
        "year", "month", *keys, "total_trips", "total_revenue", "prior_trips", "prior_revenue", *_changes()
    )


# Zone and borough views --------------------------------------------------------

def zone_demand_vs_efficiency(zone_trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Zones ranked by volume and by revenue per minute, side by side.

    ``zone_trips`` are cleaned trips labelled with their pickup zone (as for
    the zone summary).  Zones below ``min_trips`` are dropped first, which
    removes the noisy ranks of thinly sampled zones.  The ranking windows
    run over one row per zone, a table bounded by the zone dictionary.
    """
    keys = ["pickup_location_id", "pickup_borough", "pickup_zone"]
    per_zone = zone_trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.try_divide(F.sum("total_amount"), F.sum("trip_duration_minutes").cast("double")).alias(
            "revenue_per_minute"
        ),
    )
    kept = per_zone.filter(F.col("total_trips") >= F.lit(min_trips))
    return kept.select(
        *keys,
        "total_trips",
        "total_revenue",
        "revenue_per_minute",
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("total_trips"))).cast("long").alias(
            "trips_rank"
        ),
        F.dense_rank()
        .over(Window.orderBy(F.desc_nulls_last("revenue_per_minute")))
        .cast("long")
        .alias("efficiency_rank"),
    )


def zone_revenue_efficiency_monthly(zone_perf: DataFrame, min_trips: int = 100) -> DataFrame:
    """Per file month, zones with at least ``min_trips`` ranked by revenue
    per minute and by volume (dense ranks, NULL efficiency last)."""
    w = Window.partitionBy("year", "month")
    kept = zone_perf.filter(F.col("total_trips") >= F.lit(min_trips))
    return kept.select(
        "year",
        "month",
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "total_trips",
        "revenue_per_minute",
        F.dense_rank().over(w.orderBy(F.desc_nulls_last("total_trips"))).cast("long").alias(
            "volume_rank"
        ),
        F.dense_rank()
        .over(w.orderBy(F.desc_nulls_last("revenue_per_minute")))
        .cast("long")
        .alias("efficiency_rank"),
    )


def borough_demand_share(zone_perf: DataFrame) -> DataFrame:
    """Each pickup borough's trips and revenue and its share of the whole.

    The share window runs over one row per borough.
    """
    per_b = zone_perf.groupBy("pickup_borough").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
    )
    everything = Window.partitionBy()
    return per_b.select(
        "pickup_borough",
        "trips",
        "revenue",
        F.try_divide(F.col("trips").cast("double"), F.sum("trips").over(everything).cast("double")).alias(
            "trip_share"
        ),
        F.try_divide(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share"),
    )


def top_zones_per_month(zone_perf: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest pickup zones of each file month; ties broken by
    zone key, so ranks are never shared."""
    w = Window.partitionBy("year", "month").orderBy(
        F.desc_nulls_last("total_trips"),
        F.asc_nulls_last("pickup_location_id"),
        F.asc_nulls_last("pickup_borough"),
        F.asc_nulls_last("pickup_zone"),
    )
    ranked = zone_perf.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= F.lit(n)).select(
        "year",
        "month",
        "rank",
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "total_trips",
        "total_revenue",
        "revenue_per_minute",
    )


def top_routes_per_month(route_perf: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue directed routes of each file month.

    Spark plans the rank filter as a per-partition ``WindowGroupLimit``
    before the shuffle, so only the top rows of each month travel.
    """
    w = Window.partitionBy("year", "month").orderBy(
        F.desc_nulls_last("total_revenue"),
        F.asc_nulls_last("pickup_location_id"),
        F.asc_nulls_last("dropoff_location_id"),
        F.asc_nulls_last("pickup_zone"),
        F.asc_nulls_last("dropoff_zone"),
    )
    known = route_perf.filter(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    ranked = known.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= F.lit(n)).select(
        "year",
        "month",
        "rank",
        "pickup_location_id",
        "pickup_zone",
        "dropoff_location_id",
        "dropoff_zone",
        "total_trips",
        "total_revenue",
    )


def borough_flow_matrix(route_perf: DataFrame) -> DataFrame:
    """Directed trips and revenue between pickup and dropoff boroughs."""
    return route_perf.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
        F.try_divide(F.sum("total_revenue"), F.sum("total_trips").cast("double")).alias(
            "revenue_per_trip"
        ),
    )


# Airport corridors -----------------------------------------------------------------

def airport_ids(zones: DataFrame, label: str = "Airports") -> DataFrame:
    """Distinct IDs whose service zone, unquoted and trimmed, is ``label``."""
    sz = F.trim(strip_quotes("service_zone"))
    return zones.filter(sz == F.lit(label)).select("locationid").distinct()


def _flag_role(df: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    a = airports.select(
        F.col("locationid").alias(f"_{role}_airport"), F.lit(True).alias(f"{role}_is_airport")
    )
    j = df.join(a, df[f"{role}_location_id"] == a[f"_{role}_airport"], "left")
    return j.drop(f"_{role}_airport").withColumn(
        f"{role}_is_airport", F.coalesce(F.col(f"{role}_is_airport"), F.lit(False))
    )


def flag_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """``df`` with boolean ``pickup_is_airport`` and ``dropoff_is_airport``.

    ``airports`` holds distinct IDs, so flagging never duplicates a row.
    """
    return _flag_role(_flag_role(df, airports, "pickup"), airports, "dropoff")


def airport_corridors(route_perf: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue routes starting or ending at an airport,
    labelled ``from_airport``, ``to_airport`` or ``between_airports``."""
    airports = airport_ids(zones)
    flagged = flag_airports(route_perf, airports)
    touching = flagged.filter(F.col("pickup_is_airport") | F.col("dropoff_is_airport"))
    keys = ["pickup_location_id", "pickup_zone", "dropoff_location_id", "dropoff_zone"]
    per_route = touching.groupBy(*keys, "pickup_is_airport", "dropoff_is_airport").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
    )
    direction = (
        F.when(F.col("pickup_is_airport") & F.col("dropoff_is_airport"), F.lit("between_airports"))
        .when(F.col("pickup_is_airport"), F.lit("from_airport"))
        .otherwise(F.lit("to_airport"))
    )
    return (
        per_route.select(*keys, direction.alias("direction"), "trips", "revenue")
        .orderBy(
            F.desc_nulls_last("revenue"),
            *[F.asc_nulls_last(k) for k in ["pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone"]],
        )
        .limit(n)
    )


def two_way_corridors(
    route_perf: DataFrame,
    zones: DataFrame,
    n: int = 10,
    exclude_airports: bool = True,
    exclude: tuple[str, ...] = ("N/A",),
) -> DataFrame:
    """The ``n`` highest-revenue corridors with both directions merged.

    Names lose every double quote; the pair is ordered (smaller name first)
    so A to B and B to A meet in one group.
    """
    df = route_perf
    if exclude_airports:
        airports = airport_ids(zones)
        df = flag_airports(df, airports)
        df = df.filter(~F.col("pickup_is_airport") & ~F.col("dropoff_is_airport"))
    named = df.select(
        strip_quotes("pickup_zone").alias("a"),
        strip_quotes("dropoff_zone").alias("b"),
        "total_trips",
        "total_revenue",
    ).filter(~F.col("a").isin(*exclude) & ~F.col("b").isin(*exclude))
    pairs = named.select(
        F.least("a", "b").alias("zone_a"),
        F.greatest("a", "b").alias("zone_b"),
        "total_trips",
        "total_revenue",
    )
    per_pair = pairs.groupBy("zone_a", "zone_b").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        F.sum("total_revenue").cast("double").alias("revenue"),
    )
    return per_pair.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("zone_a"), F.asc_nulls_last("zone_b")
    ).limit(n)

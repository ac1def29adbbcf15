"""Row-level audits of the raw trips and the zone dictionary.

These find the rows that the summary tables would silently absorb or drop:
rule failures, misfiled and repeated records, zone IDs the dictionary lacks,
dictionary IDs listed twice, and re-sent rows in a late delivery.  Each is a
lazy DataFrame built from filters, grouped aggregates and joins; none of them
gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, DRY_RUN_SKIP, CleaningRules
from meterflow.operators.quality import flag_count
from meterflow.schemas import BRONZE_TRIPS

RAW_COLUMNS = [f.name for f in BRONZE_TRIPS.fields]

# Bits of the broadcast table that marks wanted row hashes (16 MB).
MARK_BITS = 1 << 27


def cleaning_rule_flags(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw trip with the rules it fails and a verdict.

    ``failed_rules`` lists the false rules in rule order; a rule with a
    NULL input is undecided and not listed.  ``verdict`` is ``valid`` when
    all rules hold, ``rejected`` when any fails, else ``undetermined``.
    """
    failed = rules.failed_rules()
    verdict = (
        F.when(rules.keep(), F.lit("valid"))
        .when(F.size(failed) > 0, F.lit("rejected"))
        .otherwise(F.lit("undetermined"))
    )
    return bronze.select(*RAW_COLUMNS, failed.alias("failed_rules"), verdict.alias("verdict"))


def _missing_input(rules: CleaningRules) -> Column:
    out = F.lit(False)
    for c in rules.tested_columns():
        out = out | F.col(c).isNull()
    return out


def rejection_reasons(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Failed rule names in rule order, then ``missing_input`` when a tested
    column is NULL."""
    return F.concat(
        rules.failed_rules(),
        F.when(_missing_input(rules), F.array(F.lit("missing_input"))).otherwise(
            F.array().cast("array<string>")
        ),
    )


def rejected_trips(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips that cleaning drops, with their reasons.

    The complement of the cleaned table: a row is here exactly when the
    conjunction of the rules is false or NULL, so the kept and the rejected
    rows together are the raw table, each row once.
    """
    dropped = bronze.filter(~F.coalesce(rules.keep(), F.lit(False)))
    return dropped.select(*RAW_COLUMNS, rejection_reasons(rules).alias("reasons"))


def rejected_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason (a row with two reasons counts under both)."""
    return (
        quarantine.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def misfiled_trips(bronze: DataFrame) -> DataFrame:
    """Trips whose pickup calendar month differs from their file's month.

    Year and month are compared as numbers; rows with a NULL pickup are not
    listed.
    """
    pu = F.col("tpep_pickup_datetime")
    same = (F.year(pu) == F.col("year").try_cast("int")) & (
        F.month(pu) == F.col("month").try_cast("int")
    )
    return bronze.filter(pu.isNotNull() & ~F.coalesce(same, F.lit(False))).select(
        *RAW_COLUMNS,
        F.year(pu).cast("string").alias("pickup_year"),
        F.lpad(F.month(pu).cast("string"), 2, "0").alias("pickup_month"),
    )


def duplicate_trip_groups(bronze: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once, with their copy count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Row
    hashes are counted first, so that of the whole rows only those whose hash
    repeats are shuffled; copies of a row never travel more than once per task.
    """
    repeated = (
        bronze.groupBy(F.xxhash64(*RAW_COLUMNS).alias("_hash"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= F.lit(2))
    )
    return (
        rows_marked(bronze, repeated)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= F.lit(2))
    )


def unmatched_zone_ids(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip counts per (role, zone ID) for IDs the dictionary lacks.

    Both roles come from one scan: each trip yields a pickup and a dropoff
    entry, which are counted per ID before the anti-join, so the join sees
    at most one row per distinct ID and role.  NULL IDs never match and form
    one row per role.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("location_id")),
        )
    )
    per_id = (
        bronze.select(roles.alias("r"))
        .select("r.role", "r.location_id")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    known = zones.select(F.col("locationid").alias("_known"))
    return per_id.join(known, per_id["location_id"] == known["_known"], "left_anti").select(
        "role", "location_id", "trip_count"
    )


def zone_lookup_duplicates(zones: DataFrame) -> DataFrame:
    """Dictionary IDs listed more than once, with their distinct names."""
    return (
        zones.filter(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("zone").alias("distinct_names"),
        )
        .filter(F.col("row_count") >= F.lit(2))
    )


def dry_run_gap(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Why the dry run's valid count exceeds the cleaned table's size.

    ``gap_rows`` are rows the dry run passes but cleaning drops (trips
    under one whole minute); ``undetermined_rows`` are rows the dry run
    neither passes nor fails because of NULL inputs.  One scan.
    """
    p = rules.keep(skip=DRY_RUN_SKIP)
    agg = bronze.agg(
        F.count(F.lit(1)).alias("_total"),
        flag_count(p).alias("_valid"),
        flag_count(~p).alias("_rejected"),
        F.count(F.when(rules.keep(), F.lit(1))).alias("_silver"),
    )
    return agg.select(
        F.col("_valid").alias("dry_run_valid"),
        F.col("_silver").alias("silver_rows"),
        (F.col("_valid") - F.col("_silver")).alias("gap_rows"),
        (F.col("_total") - F.col("_valid") - F.col("_rejected")).alias("undetermined_rows"),
    )


def unquote(c: str | Column) -> Column:
    """Trim blanks, remove one surrounding pair of double quotes, trim again.

    Inner quotes, commas and case are kept; NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.trim(F.substring(t, F.lit(2), F.length(t) - F.lit(2)))).otherwise(t)


def zone_lookup_unquoted(zones: DataFrame) -> DataFrame:
    """The dictionary with text values freed of surrounding quotes and blanks."""
    return zones.select(
        "locationid",
        unquote("borough").alias("borough"),
        unquote("zone").alias("zone"),
        unquote("service_zone").alias("service_zone"),
    )


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def in_months_of(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """``table`` restricted to the file months that occur in ``candidates``.

    A semi-join with the candidates' distinct (year, month) pairs; on a
    ``year=/month=`` layout Spark turns it into dynamic partition pruning,
    so months the candidates never name are not read.  Tables without both
    columns are returned as they are.
    """
    keys = [c for c in ("year", "month") if c in table.columns and c in candidates.columns]
    if len(keys) < 2:
        return table
    # Bounded by the calendar.
    months = F.broadcast(candidates.select(*keys).distinct())
    return table.join(months, keys, "left_semi")


def with_marks(table: DataFrame, hashes: DataFrame, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """``table`` with ``_marked``: may the row's hash over ``cols`` be a ``_hash``
    of ``hashes``?  True for all that are, and for few others.

    The hashes are marked in a table of ``MARK_BITS`` bits that is broadcast,
    so no row of ``table`` is shuffled to find out.  Rows that are equal but for
    NaN forms or the sign of zero hash alike; unequal rows may too, so callers
    compare the rows that are left.
    """
    slot = F.pmod(F.col("_hash"), F.lit(MARK_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = (
        hashes.select(bucket.alias("_bucket"), bit.alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    )
    byte = F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    hashed = table.withColumn("_hash", F.xxhash64(*cols)).withColumn("_bucket", bucket)
    return hashed.join(F.broadcast(marks), "_bucket", "left").select(
        *table.columns, F.coalesce(marked, F.lit(False)).alias("_marked")
    )


def rows_marked(table: DataFrame, hashes: DataFrame, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """The rows of ``table`` that :func:`with_marks` marks."""
    return with_marks(table, hashes, cols).filter("_marked").select(*table.columns)


def flag_present(
    candidates: DataFrame,
    table: DataFrame,
    cols: list[str] = RAW_COLUMNS,
    flag: str = "present",
) -> DataFrame:
    """``candidates`` with a boolean ``flag``: does an equal row exist in
    ``table``?  Rows are equal when every column in ``cols`` is equal, NULL
    to NULL and NaN to NaN.

    Of the table (all landed trips) only rows that hash like a candidate are
    kept, each once, and then compared in full, so what is shuffled grows with
    the candidates and not with the table.  Candidate multiplicity is kept.
    """
    prefix = "_p_"
    hashes = candidates.select(F.xxhash64(*cols).alias("_hash"))
    alike = rows_marked(in_months_of(table, candidates), hashes, cols).select(*cols).distinct()
    found = alike.select(*[F.col(c).alias(prefix + c) for c in cols], F.lit(True).alias(flag))
    joined = candidates.join(found, _null_safe_equal(candidates, found, cols, prefix), "left")
    return joined.select(
        *candidates.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def late_delivery_profile(late: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per file month of a conformed late delivery: rows, re-sends of landed
    trips, and new rows.  Repeats count each time."""
    flagged = flag_present(late, bronze, flag="resent")
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("resent"), F.lit(1))).alias("resent_rows"),
        F.count(F.when(~F.col("resent"), F.lit(1))).alias("new_rows"),
    )

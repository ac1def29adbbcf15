"""Cast a delivery written by another system to the raw trip schema.

Monthly files drift in type (32-bit IDs, codes stored as doubles, unpadded
months).  A single schema or ``mergeSchema`` cannot read such files
together, so each group of like files is read on its own, conformed, and the
groups are unioned by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterflow.schemas import BRONZE_TRIPS

# Bounds of a long, as doubles: -2^63 is representable, 2^63 is the first
# value past the top.
_LONG_LOW = -9.223372036854775808e18
_LONG_HIGH = 9.223372036854775808e18


class ConformError(ValueError):
    """A delivery column that cannot be cast to the declared type."""


def _to_long(c: Column, source: DataType) -> Column:
    if isinstance(source, IntegralType):
        return c.cast("long")
    if isinstance(source, (DoubleType, FloatType, DecimalType)):
        x = c.cast("double")
        whole = (x == F.floor(x)) & (x >= F.lit(_LONG_LOW)) & (x < F.lit(_LONG_HIGH))
        return F.when(whole, x.cast("long"))
    if isinstance(source, StringType):
        return c.try_cast("long")
    raise ConformError(f"cannot cast {source.simpleString()} to bigint")


def _cast(name: str, c: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, LongType):
        return _to_long(c, source)
    if isinstance(target, DoubleType) and isinstance(source, NumericType):
        return c.cast("double")
    if isinstance(target, StringType) and isinstance(source, (StringType, IntegralType)):
        return c.cast("string")
    if isinstance(target, TimestampNTZType) and isinstance(source, TimestampType):
        # A zoned timestamp written by another system: keep its wall clock.
        return c.cast("timestamp_ntz")
    raise ConformError(
        f"column {name}: cannot cast {source.simpleString()} to {target.simpleString()}"
    )


def conform(df: DataFrame, schema: StructType = BRONZE_TRIPS) -> DataFrame:
    """Cast ``df`` to ``schema``: same columns, order and types.

    Whole-number doubles become longs and any other value (fractions, NaN,
    out of range) becomes NULL; ``month`` is left-padded to two characters;
    columns outside the schema are dropped.  A missing column or a type
    that has no safe cast raises :class:`ConformError` before any row is
    read.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            raise ConformError(f"column {field.name} is missing")
        c = _cast(field.name, F.col(src.name), src.dataType, field.dataType)
        if field.name == "month":
            # Only pad: lpad would also shorten a longer value.
            c = F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def conform_late_delivery(
    spark: SparkSession, paths: list[str] | str, schema: StructType = BRONZE_TRIPS
) -> DataFrame:
    """Read each delivery path with its own file schema, conform, union."""
    if isinstance(paths, str):
        paths = [paths]
    parts = [conform(spark.read.parquet(p), schema) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

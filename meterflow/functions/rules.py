"""The eight trip cleaning rules as named predicates.

Each rule is a ``keep`` predicate on raw (Bronze) column names.  The same
definitions drive the cleaned table, the dry run, the per-row rule flags,
the quarantine of rejected rows and the audit of the cleaned table, so they
can never drift apart.  Thresholds are parameters; the defaults are the
limits the cleaned table is built with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import duration_minutes


@dataclass(frozen=True)
class CleaningRules:
    """Limits of a valid trip.

    distance: ``min_distance < trip_distance <= max_distance`` (miles)
    fare: ``fare_amount >= min_fare`` and not NaN
    total: ``min_total < total_amount <= max_total``
    duration: dropoff after pickup and
    ``min_minutes < whole minutes <= max_minutes``
    """

    min_distance: float = 0.0
    max_distance: float = 100.0
    min_fare: float = 0.0
    min_total: float = 0.0
    max_total: float = 500.0
    min_minutes: int = 0
    max_minutes: int = 180

    # Column names on the raw side.
    distance_col: str = "trip_distance"
    fare_col: str = "fare_amount"
    total_col: str = "total_amount"
    pickup_col: str = "tpep_pickup_datetime"
    dropoff_col: str = "tpep_dropoff_datetime"

    def for_columns(self, **names: str) -> "CleaningRules":
        """The same limits over other column names (e.g. cleaned names)."""
        fields = dict(self.__dict__)
        fields.update(names)
        return CleaningRules(**fields)

    def minutes(self) -> Column:
        return duration_minutes(self.pickup_col, self.dropoff_col)

    def keep_predicates(self, minutes: Column | None = None) -> dict[str, Column]:
        """Rule name -> keep predicate, in rule order.

        A predicate is NULL when a tested column is NULL; filters drop such
        rows, and conditional counts count them as neither passing nor
        failing.
        """
        d = F.col(self.distance_col)
        fare = F.col(self.fare_col)
        tot = F.col(self.total_col)
        pu = F.col(self.pickup_col)
        do = F.col(self.dropoff_col)
        m = self.minutes() if minutes is None else minutes
        return {
            "distance_positive": d > F.lit(self.min_distance),
            "distance_max": d <= F.lit(self.max_distance),
            # NaN compares greater than any number in Spark, so it would pass
            # a lower bound alone; it is rejected explicitly.
            "fare_nonnegative": (fare >= F.lit(self.min_fare)) & ~F.isnan(fare),
            "total_positive": tot > F.lit(self.min_total),
            "total_max": tot <= F.lit(self.max_total),
            "dropoff_after_pickup": do > pu,
            "duration_positive": m > F.lit(self.min_minutes),
            "duration_max": m <= F.lit(self.max_minutes),
        }

    def tested_columns(self) -> list[str]:
        """The columns the rules read; a NULL in any leaves a rule undecided."""
        return [self.distance_col, self.fare_col, self.total_col, self.pickup_col, self.dropoff_col]

    def failed_rules(self, minutes: Column | None = None) -> Column:
        """Array of the names of rules that are false, in rule order.

        A rule whose predicate is NULL (a NULL input) is not listed.
        """
        names = [
            F.when(~p, F.lit(n)) for n, p in self.keep_predicates(minutes).items()
        ]
        return F.filter(F.array(*names), lambda x: x.isNotNull())

    def keep(self, minutes: Column | None = None, skip: tuple[str, ...] = ()) -> Column:
        """Conjunction of all keep predicates except those in ``skip``."""
        preds = [p for n, p in self.keep_predicates(minutes).items() if n not in skip]
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out


DEFAULT_RULES = CleaningRules()

# The dry run of cleaning tests every rule but the positive-duration one, as
# the original profiling query did; it therefore counts sub-minute trips as
# valid although the cleaned table drops them.
DRY_RUN_SKIP = ("duration_positive",)

"""Calendar periods used to partition weather data."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from zonewatt.functions.times import DateRange, year_month

UNROUTED = "unrouted"
BAD_TIME = "bad_time"
PROCESSED = "processed"

# Month abbreviations used in single-month period labels.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_LABEL = re.compile(rf"([1-9][0-9]{{0,3}})_({'|'.join(MONTH_NAMES)})")


class Period(NamedTuple):
    """A range of consecutive months within one year, with the label used to name its output."""

    label: str
    year: int
    first_month: int = 1
    last_month: int = 12

    @classmethod
    def of_month(cls, year: int, month: int) -> "Period":
        """Create a one-month period labelled like ``2025_nov``; raise ``ValueError`` if invalid."""
        first_day = DateRange.of_month(year, month).first
        return cls(
            f"{first_day.year}_{MONTH_NAMES[first_day.month - 1]}", year, month, month
        )

    def dates(self) -> DateRange:
        """Return the date range that the period covers."""
        return DateRange(
            DateRange.of_month(self.year, self.first_month).first,
            DateRange.of_month(self.year, self.last_month).last,
        )


# The standard outputs: each closed year, the closed months of 2025, and the month being refreshed.
DEFAULT_PERIODS = (
    *(Period(str(year), year) for year in range(2018, 2025)),
    Period("2025_jan_oct", 2025, 1, 10),
    Period("2025_nov", 2025, 11, 11),
)


def parse_month_periods(labels: Iterable[str]) -> list[Period]:
    """Parse single-month labels such as ``2025_nov`` into periods, ignoring all other labels."""
    matches = filter(None, map(_MONTH_LABEL.fullmatch, labels))
    return [
        Period.of_month(int(match[1]), MONTH_NAMES.index(match[2]) + 1)
        for match in matches
    ]


def period_label(
    timestamp: Column, periods: Sequence[Period] = DEFAULT_PERIODS
) -> Column:
    """Return the label of the first period that contains the timestamp, or null."""
    labels = (
        when(period.dates().contains(timestamp), period.label) for period in periods
    )
    return coalesce(*labels, lit(None).cast("string"))


def count_by_split_outcome(
    df: DataFrame, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Count rows by ``outcome`` (period, unrouted or bad time), plus a total of valid timestamps."""
    timestamp = col("timestamp")
    outcome = col("outcome")
    fallback_outcome = when(timestamp.isNull(), BAD_TIME).otherwise(UNROUTED)
    processed_total = struct(
        lit(PROCESSED).alias("outcome"),
        zeroifnull(F.sum(when(outcome != BAD_TIME, col("n_rows")))).alias("n_rows"),
    )
    return (
        df.groupBy(
            coalesce(period_label(timestamp, periods), fallback_outcome).alias(
                "outcome"
            )
        )
        .agg(count("*").alias("n_rows"))
        .agg(
            array_append(
                collect_list(struct(outcome, "n_rows")), processed_total
            ).alias("all")
        )
        .select(inline("all"))
    )


def count_unrouted_by_month(
    df: DataFrame, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Count rows per month that have a valid timestamp but match no period."""
    timestamp = col("timestamp")
    return (
        df.filter(timestamp.isNotNull() & period_label(timestamp, periods).isNull())
        .withColumns(year_month())
        .groupBy("year", "month")
        .agg(count("*").alias("n_rows"))
    )


def summarize_periods(routed_df: DataFrame) -> DataFrame:
    """Return each period's row count and its first and last timestamps."""
    return routed_df.groupBy("period").agg(
        count("*").alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )

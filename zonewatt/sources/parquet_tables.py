"""Plain Parquet tables with crash-safe, single-writer updates."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from zonewatt.filesystem import SharedPath, validate_overwrite_path
from zonewatt.functions.times import year_month
from zonewatt.operators.ranking import sort_with_salting
from zonewatt.schemas import ZONE_TIME_KEY
from zonewatt.workspace import save_parquet

YearMonth = tuple[int, int]


def read_existing(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read the Parquet paths that exist, or return an empty DataFrame if none do."""
    existing_paths = [path for path in paths if SharedPath(spark, path).exists()]
    df = (
        spark.read.schema(schema).parquet(*existing_paths)
        if existing_paths
        else spark.range(0).limit(0)
    )
    return df.to(StructType.fromDDL(schema))


@dataclass(frozen=True)
class Days:
    """The distinct dates in a batch. The set stays small regardless of row count."""

    dates: frozenset[dt.date]

    @classmethod
    def of(cls, df: DataFrame, time_col: str = "timestamp") -> "Days":
        """Collect the distinct dates in ``time_col``."""
        distinct_dates = df.select(col(time_col).cast("date")).distinct()
        return cls(frozenset(date for (date,) in distinct_dates.collect()))

    def with_neighbours(self, offset: int) -> "Days":
        """Return these dates plus each date shifted by ``offset`` days."""
        return Days(self.dates | {date + dt.timedelta(offset) for date in self.dates})

    def months(self) -> list[YearMonth]:
        """Return the distinct ``(year, month)`` pairs in sorted order."""
        return sorted({(date.year, date.month) for date in self.dates})

    def contains(self, time_col: str) -> Column:
        """Build a filter on a date or timestamp column. Date columns get predicate pushdown."""
        date_literals = ", ".join(f"DATE '{date}'" for date in sorted(self.dates))
        return (
            expr(f"CAST({time_col} AS DATE) IN ({date_literals})")
            if date_literals
            else lit(False)
        )


class ParquetTable:
    """A table that supports read-modify-write updates.

    An update is fully written to a staging directory before it overwrites the table. A failure
    during staging leaves the table untouched; after a failure during publishing, :meth:`read`
    uses the staged rows and the next writer publishes them again.

    Rows are conformed to the schema on write: extra columns are dropped and missing ones are null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self._staged = f"{self.path}_staged"
        self._pending = SharedPath(spark, f"{self.path}_pending")

    def read(self) -> DataFrame:
        """Read the table as of its last fully staged update. Empty if never written."""
        return self._with_staged() if self.is_pending() else self.read_published()

    def read_published(self) -> DataFrame:
        """Read the published data, ignoring any staged update."""
        return read_existing(self.spark, self.schema, self.path)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of applying ``transform`` to it."""
        self.recover()
        self.stage(transform(self.read()))
        self.publish()

    def stage(self, df: DataFrame) -> None:
        """Write ``df`` to the staging directory, replacing any previously staged data."""
        if self.is_pending():
            self._pending.write_text("")
        save_parquet(df.to(self._fields), self._staged)
        self._pending.write_text(
            f"{self._staged} is complete and waits to be published\n"
        )

    def read_staged(self) -> DataFrame:
        """Read the most recently staged rows."""
        return self.spark.read.schema(self._fields).parquet(self._staged)

    def publish(self) -> None:
        """Copy the staged rows over the table. This is idempotent."""
        self._replace(self.read_staged())
        self._pending.write_text("")

    def is_pending(self) -> bool:
        """Return whether an update is fully staged but not yet fully published."""
        return self._pending.has_content()

    def recover(self) -> None:
        """Finish an interrupted update, if there is one."""
        if self.is_pending():
            self.publish()

    def _with_staged(self) -> DataFrame:
        return self.read_staged()

    def _replace(self, df: DataFrame) -> None:
        save_parquet(df, self.path)


class MonthlyTable(ParquetTable):
    """A table partitioned by year and month, where updates rewrite only the affected partitions.

    Rows are range-partitioned on write, so a large month is spread over many sorted files
    and a small one takes a single file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str = "timestamp",
        sort_cols: Sequence[str] = ZONE_TIME_KEY,
    ):
        super().__init__(spark, path, schema)
        self._time = time_col
        self._order = sort_cols

    def read_months(self, months: Iterable[YearMonth]) -> DataFrame:
        """Read the published partitions for ``months`` without listing files in the others."""
        return read_existing(self.spark, self.schema, *map(self._folder, months))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self.recover()
        validate_overwrite_path(self.spark, self.path)
        self._write(df, "overwrite", "static")

    def overwrite_months(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not read from this table."""
        self.recover()
        self._replace(df)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._write(df, "append", "static")

    def update_months(
        self, months: Sequence[YearMonth], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given months with the result of applying ``transform`` to their rows.

        Staging is skipped if none of the partitions exist yet, since no data can be lost.
        """
        self.recover()
        updated = transform(self.read_months(months))
        if any(
            SharedPath(self.spark, self._folder(month)).exists() for month in months
        ):
            self.stage(updated)
            self.publish()
        else:
            self._replace(updated)

    def _folder(self, month: YearMonth) -> str:
        return f"{self.path}/year={month[0]}/month={month[1]}"

    def _with_staged(self) -> DataFrame:
        staged = self.read_staged()
        staged_months = [
            year * 100 + month for year, month in Days.of(staged, self._time).months()
        ]
        published = read_existing(
            self.spark, f"{self.schema}, year int, month int", self.path
        )
        unchanged = published.filter(
            ~(col("year") * 100 + col("month")).isin(staged_months)
        )
        return unchanged.drop("year", "month").unionByName(staged)

    def _replace(self, df: DataFrame) -> None:
        self._write(df, "overwrite", "dynamic")

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        with_year_month = df.to(self._fields).withColumns(year_month(self._time))
        (
            sort_with_salting(with_year_month, ["year", "month", *self._order])
            .write.mode(mode)
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy("year", "month")
            .parquet(self.path)
        )

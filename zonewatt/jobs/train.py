"""Train, save and incrementally update the baseline model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
    zeroifnull,
)

from zonewatt.errors import NoDataError
from zonewatt.functions.times import week_slot
from zonewatt.operators.baseline import Baseline, weekly_profile
from zonewatt.operators.load import (
    DEFECTS,
    rejection_reason,
    deduplicate_keep_first,
    parse_load_lines,
    find_lines_to_upsert,
)
from zonewatt.reporting import log
from zonewatt.schemas import (
    MODEL_KEY,
    LINE_ORDER_COLUMNS,
    MODEL_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
)
from zonewatt.sources.csv_files import scan_load_files
from zonewatt.sources.parquet_tables import Days, read_existing
from zonewatt.sources.versioned_tables import VersionedTable, list_active_versions
from zonewatt.workspace import cached, materialize, save_parquet

DEFAULT_MODEL_PATH = "models/baseline.parquet"

# Loads are summed exactly, as decimals, in buckets that span this many orders of magnitude.
_CLASS_DIGITS = 8
_EXACT_SUM = "decimal(38, 19)"


def save_model(cells: DataFrame, model_path: str) -> DataFrame:
    """Overwrite the saved model, log its cell count and return it as read back from storage."""
    saved_cells = save_parquet(cells, model_path)
    log.info("Wrote a model of %d cells to %s", saved_cells.count(), model_path)
    return saved_cells


def load_model(spark: SparkSession, model_path: str = DEFAULT_MODEL_PATH) -> Baseline:
    """Load a saved model, or its latest complete version, and validate its keys and means."""
    versions = list_active_versions(spark, model_path)
    return Baseline.from_cells(
        spark.read.parquet(versions[-1].path if versions else model_path)
    )


def train(
    raw_load: DataFrame,
    model_path: str = DEFAULT_MODEL_PATH,
    time_formats: Sequence[str] = (),
    with_counts: bool = False,
) -> DataFrame:
    """Clean raw load lines and save the mean load per zone, weekday and hour.

    ``time_formats`` are Spark datetime patterns accepted in addition to the standard formats.
    Rejected line counts are logged by reason. If no line is valid, the job fails and leaves the
    existing model unchanged.
    """
    metrics = Observation()
    counts = (
        count_if(rejection_reason() == reason).alias(reason) for reason in DEFECTS
    )
    lines = (
        parse_load_lines(raw_load, time_formats)
        .observe(metrics, *counts)
        .dropna(subset=READING_COLUMNS)
    )
    cells = materialize(weekly_profile(deduplicate_keep_first(lines), with_counts))
    if cells.isEmpty():
        raise NoDataError("No load line is valid; check the format of the times")
    if any(metrics.get.values()):
        log.warning("Lines dropped, by reason: %s", str(metrics.get))
    return save_model(cells, model_path)


def train_from_files(
    spark: SparkSession,
    pattern: str,
    model_path: str = DEFAULT_MODEL_PATH,
    skip_incomplete: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Train on CSV exports matching a glob pattern and record skipped files next to the model."""
    scan = scan_load_files(spark, pattern, skip_incomplete).report_beside(model_path)
    return train(scan.records(), model_path, time_formats)


class IncrementalModel:
    """A persisted model that ingests new lines without retraining on the full history.

    Its state is the deduplicated reading per zone and timestamp, plus each cell's count and sum.
    Sums are exact, so retracting a superseded load of any size leaves no rounding error. Each
    update publishes a new version under ``model_path``; forecasts read the latest complete one.
    """

    _CELL_SCHEMA = (
        f"{MODEL_SCHEMA}, n_readings bigint, previous_mean double, "
        f"sums array<struct<magnitude: bigint, total: {_EXACT_SUM}, n: bigint>>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.model_path = f"{folder}/model"
        schema = f"{READING_SCHEMA}, displaced_mw double"
        self.readings = VersionedTable(spark, f"{folder}/readings", schema)

    def read(self) -> DataFrame:
        """Read the model cells. ``previous_mean`` holds the mean before the last update."""
        paths = (
            version.path
            for version in list_active_versions(self.spark, self.model_path)
        )
        return read_existing(self.spark, self._CELL_SCHEMA, *paths).drop("sums")

    def rebuild(self, lines: DataFrame) -> None:
        """Rebuild the model from the full set of valid lines."""
        self.readings.replace(deduplicate_keep_first(lines))
        self._publish()

    def update(self, lines: DataFrame) -> None:
        """Idempotently upsert new valid lines, superseding readings later in line order."""
        with cached(lines.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS)) as batch:
            self.readings.upsert(
                find_lines_to_upsert(self.readings.read_history(Days.of(batch)), batch)
            )
        self._publish()

    def _publish(self) -> None:
        """Publish a version with all pending readings, including those of an interrupted update.

        Each model version is numbered after the last readings version it includes.
        """
        published = list_active_versions(self.spark, self.model_path)
        last_applied = published[-1].number if published else 0
        pending = [
            version
            for version in self.readings.versions()
            if version.number > last_applied
        ]
        deltas = [version for version in pending if not version.is_full]
        base_paths = (
            [] if pending[0].is_full else [version.path for version in published]
        )
        cells = _updated_cells(
            read_existing(self.spark, self._CELL_SCHEMA, *base_paths),
            _to_scaled_decimals(
                self.readings.read_versions(pending), "load_mw", sign=1
            ),
            _to_scaled_decimals(
                self.readings.read_versions(deltas), "displaced_mw", sign=-1
            ),
        )
        cells.write.parquet(f"{self.model_path}/full={pending[-1].number}")


def _magnitude_unit(magnitude: Column) -> Column:
    return F.pow(lit(10.0), _CLASS_DIGITS * magnitude)


def _to_scaled_decimals(readings: DataFrame, load: str, sign: int) -> DataFrame:
    """Convert loads to decimals in their magnitude bucket's unit. Bucket 0 spans 0.01 to 1e6."""
    exponent = greatest(zeroifnull(log10(F.abs(load))), lit(-290.0))
    magnitude = floor((exponent + 2) / _CLASS_DIGITS)
    scaled = (sign * col(load) / _magnitude_unit(col("magnitude"))).cast(_EXACT_SUM)
    return (
        readings.dropna(subset=load)
        .withColumns({**week_slot(), "magnitude": magnitude})
        .select(
            *MODEL_KEY,
            "magnitude",
            scaled.alias("total"),
            lit(sign).cast("long").alias("n"),
        )
    )


def _updated_cells(
    cells: DataFrame, additions: DataFrame, retractions: DataFrame
) -> DataFrame:
    load_sum = F.sum(col("total").cast("double") * _magnitude_unit(col("magnitude")))
    return (
        cells.select(*MODEL_KEY, "load_mean", inline("sums"))
        .unionByName(additions.unionByName(retractions), allowMissingColumns=True)
        .groupBy(*MODEL_KEY, "magnitude")
        .agg(
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
            F.max("load_mean").alias("old"),
        )
        .groupBy(*MODEL_KEY)
        .agg(
            (load_sum / F.sum("n")).alias("load_mean"),
            F.sum("n").alias("n_readings"),
            F.max("old").alias("previous_mean"),
            collect_list(struct("magnitude", "total", "n")).alias("sums"),
        )
    )

"""A resumable entry point for the five nightly jobs."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from zonewatt.errors import ZonewattError
from zonewatt.filesystem import is_complete
from zonewatt.jobs.predict import forecast_path, predict_day, read_forecast
from zonewatt.jobs.split import read_periods, split_weather
from zonewatt.jobs.train import train
from zonewatt.jobs.weather import Provider, backfill, read_download, replace_period
from zonewatt.operators.periods import DEFAULT_PERIODS, Period
from zonewatt.reporting import log
from zonewatt.sources.parquet_tables import read_existing
from zonewatt.workspace import save_parquet

# Jobs in execution order, each mapped to its upstream dependency.
JOBS = {
    "train": None,
    "predict": "train",
    "download": None,
    "split": "download",
    "renew": "split",
}


@dataclass(frozen=True)
class NightlyRun:
    """A single nightly pipeline run that writes all outputs to ``folder``.

    A job's receipt (its completion marker) is written only after its output is committed, and the
    job counts as finished only once the receipt is committed. Every job overwrites its output, so
    unfinished jobs are safe to rerun. Receipts are keyed by forecast date, so the next night's run
    in the same folder executes every job. ``renew`` refetches the last of the ``periods``. Weather
    is stored twice, as the download and split by period, so those CSV files are compressed unless
    ``gzip`` is disabled.
    """

    spark: SparkSession
    raw_load: DataFrame
    provider: Provider
    forecast_date: dt.date
    folder: str
    periods: tuple[Period, ...] = DEFAULT_PERIODS
    time_formats: Sequence[str] = ()
    gzip: bool = True

    def run(self, only: str | None = None, stop_after: str | None = None) -> DataFrame:
        """Run the unfinished jobs, or ``only`` one of them, and return all receipts so far."""
        if unknown_jobs := {only, stop_after} - {None, *JOBS}:
            raise ValueError(
                f"Unknown job {unknown_jobs.pop()!r}; choose from {list(JOBS)}"
            )
        for job in [only] if only else JOBS:
            if self.is_finished(job):
                log.info("Skipping %s, which is finished", job)
            else:
                self._run_job(job)
            if job == stop_after:
                break
        return self.receipts()

    def is_finished(self, job: str) -> bool:
        """Return whether the job has a committed receipt."""
        return is_complete(self.spark, self._receipt_path(job))

    def receipts(self) -> DataFrame:
        """Return each finished ``job`` with its output row count and distinct zone count."""
        paths = (self._receipt_path(job) for job in JOBS if self.is_finished(job))
        return read_existing(
            self.spark, "job string, n_rows bigint, n_zones bigint", *paths
        )

    def _receipt_path(self, job: str) -> str:
        return f"{self.folder}/receipts/{self.forecast_date}/{job}"

    def _run_job(self, job: str) -> None:
        if JOBS[job] and not self.is_finished(JOBS[job]):
            raise ZonewattError(
                f"{job} needs the output of {JOBS[job]}, which is not finished"
            )
        handlers = {
            "train": self._train,
            "predict": self._predict,
            "download": self._download,
            "split": self._split,
            "renew": self._renew,
        }
        rows_per_zone = handlers[job]().groupBy("zone").count()
        receipt = rows_per_zone.agg(
            lit(job).alias("job"),
            zeroifnull(F.sum("count")).alias("n_rows"),
            count("*").alias("n_zones"),
        )
        save_parquet(receipt, self._receipt_path(job))

    @property
    def _model_path(self) -> str:
        return f"{self.folder}/model.parquet"

    @property
    def _download_path(self) -> str:
        return f"{self.folder}/weather.csv"

    def _train(self) -> DataFrame:
        return train(self.raw_load, self._model_path, self.time_formats)

    def _predict(self) -> DataFrame:
        path = forecast_path(self.forecast_date, f"{self.folder}/predictions")
        predict_day(self.spark, self.forecast_date, self._model_path, out_path=path)
        return read_forecast(self.spark, path)

    def _download(self) -> DataFrame:
        options = {"time_formats": self.time_formats, "gzip": self.gzip}
        backfill(self.provider, self.raw_load, self._download_path, **options)
        return read_download(self.spark, self._download_path)

    def _split(self) -> DataFrame:
        options = {"overwrite": True, "periods": self.periods, "multiline": True}
        split_weather(
            self.spark, self._download_path, self.folder, gzip=self.gzip, **options
        )
        return read_periods(self.spark, self.folder)

    def _renew(self) -> DataFrame:
        period = self.periods[-1]
        replace_period(self.provider, self.folder, period, self.gzip)
        return read_periods(self.spark, self.folder).filter(
            col("period") == period.label
        )

"""CSV tables in which every file has the same header."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from zonewatt.filesystem import SharedPath, validate_overwrite_path

_DIALECT = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Files with line breaks inside quoted fields are not splittable, so keep them small.
    "maxRecordsPerFile": 1_000_000,
}
# Higher compression levels take several times as long for files that are barely smaller.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def _build_writer(rows: DataFrame, gzip: bool) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(
        **WRITE_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    )


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite a CSV output. Reading the part files in name order preserves any sort order."""
    _build_writer(rows, gzip).csv(validate_overwrite_path(rows.sparkSession, path))


def write_csv_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    clear_others: bool,
    gzip: bool = False,
) -> None:
    """Overwrite the partitions present in ``rows``, or the whole output if ``clear_others``."""
    writer = _build_writer(rows, gzip).partitionBy(partition_col)
    if clear_others:
        writer.option("partitionOverwriteMode", "static").csv(
            validate_overwrite_path(rows.sparkSession, path)
        )
    else:
        writer.option("partitionOverwriteMode", "dynamic").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header, splitting large files across tasks. Empty fields are null.

    Without a schema every column is a string, and a file whose header differs from the others fails
    the scan instead of swapping columns. Set ``multiline`` if quoted fields may contain line
    breaks, as in the library's own outputs; each file is then read by a single task.
    """
    reader = spark.read.options(**_DIALECT, multiLine=multiline)
    if schema:
        return reader.schema(schema).csv(path)
    return reader.csv(path, enforceSchema=SharedPath(spark, path).has_content())

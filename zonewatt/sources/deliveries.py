"""Deliveries: tables that hold one whole file per row, as ``file_name`` and ``content``."""

import re
from collections.abc import Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    split,
)

from zonewatt.filesystem import SharedPath
from zonewatt.functions.text import percent_decode
from zonewatt.schemas import RAW_LOAD_COLUMNS
from zonewatt.sources.csv_files import parse_header, is_blank, strip_trailing_cr

LOAD_FILE_PATTERN = "load_metered_*.csv"


def unpack_delivery(files: DataFrame, folder: str) -> None:
    """Write each row as a file in a shared directory, from the executors.

    Task retries are idempotent. Characters that would hide a file from Spark or allow path
    traversal are percent-encoded; :func:`with_delivered_names` decodes them.
    """
    # Arrow uses "s3" for Hadoop's "s3a" scheme.
    folder_uri = re.sub("^s3a:", "s3:", SharedPath(files.sparkSession, folder).uri())

    def write_files(rows: Iterable[Row]) -> None:
        filesystem, root = FileSystem.from_uri(folder_uri)
        filesystem.create_dir(root)
        for name, content in rows:
            encoded_name = re.sub(
                r"^[._]|[%/:]", lambda match: f"%{ord(match[0]):02X}", name
            )
            with filesystem.open_output_stream(
                f"{root}/{encoded_name}", compression=None
            ) as stream:
                stream.write(content.encode())

    files.select("file_name", "content").foreachPartition(write_files)


def with_delivered_names(df: DataFrame) -> DataFrame:
    """Restore the original ``file_name`` on rows read from unpacked files."""
    return df.withColumn("file_name", percent_decode(col("file_name")))


def audit_load_headers(files: DataFrame, pattern: str = LOAD_FILE_PATTERN) -> DataFrame:
    """Report whether each file matches the ingest pattern, its missing columns and its row count.

    In ``pattern``, ``*`` matches any text.
    """
    name_regex = "(?s)^" + ".*".join(map(re.escape, pattern.split("*"))) + r"\z"
    lines = split(regexp_replace("content", "^\ufeff", ""), "\n")
    header = parse_header(lower(strip_trailing_cr(get("lines", 0))))
    return (
        files.withColumn("lines", F.filter(lines, lambda line: ~is_blank(line)))
        .withColumn("header", coalesce(header, array().cast("array<string>")))
        .select(
            "file_name",
            col("file_name").rlike(name_regex).alias("matches"),
            "header",
            array_except(lit(list(RAW_LOAD_COLUMNS)), "header").alias("missing"),
            greatest(size("lines") - 1, lit(0)).cast("long").alias("n_rows"),
        )
    )

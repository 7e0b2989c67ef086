"""Readers for directories of CSV files whose headers may differ.

Spark's CSV reader maps columns by position, which silently swaps the columns of a file that orders
them differently. This module finds each file's header in a first pass, then extracts only the
requested fields from every line. Large files are split across tasks like any text file, and the
text is never copied.

The dialect is UTF-8 with an optional byte order mark, commas, optional double quotes and one
record per LF or CRLF line. Blank lines are ignored and the first non-blank line is the header.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from zonewatt.errors import MissingColumnError, NoDataError
from zonewatt.filesystem import SharedPath
from zonewatt.functions.text import percent_decode, split_csv, unquote
from zonewatt.operators.joins import join_lookup
from zonewatt.reporting import log_row_preview
from zonewatt.schemas import MEASURES, RAW_LOAD_COLUMNS
from zonewatt.workspace import materialize, save_parquet

# Maps a header array to the 1-based position of each requested column, or 0 if it is missing.
ColumnLocator = Callable[[Column], Mapping[str, Column]]

# A line's position in its file: the split's byte offset and an ID that is consecutive per split.
_LINE_POSITION_COLUMNS = ("split_start", "line_id")


@dataclass(frozen=True)
class CsvScan:
    """Scan result: the ``lines`` of the valid files, with the requested ``fields`` as strings.

    ``skipped`` has the ``file_path``, ``file_name`` and ``missing`` columns of every other file.
    """

    lines: DataFrame
    fields: Sequence[str]
    skipped: DataFrame

    def report_beside(self, output_path: str) -> "CsvScan":
        """Write the list of skipped files to ``<output_path>_skipped_files``."""
        save_parquet(self.skipped, f"{output_path.rstrip('/')}_skipped_files")
        return self

    def records(self) -> DataFrame:
        """Return the data lines, excluding repeated headers, for downstream parsing.

        Rows include ``file_path``, ``file_name`` and ``line_no``. Here ``line_no`` is a sort key in
        file order rather than a line number, which avoids materializing the lines.
        """
        return self.lines.filter(~col("is_header")).select(
            "file_path",
            "file_name",
            struct(*_LINE_POSITION_COLUMNS).alias("line_no"),
            *self.fields,
        )

    def numbered(self) -> DataFrame:
        """Return all data lines, including repeated headers, with a 1-based ``line_no``."""
        lines = materialize(self.lines)
        file_window = Window.partitionBy("file_path").orderBy("split_start")
        offset = F.sum("n_lines").over(file_window) - col("n_lines") - col("first_id")
        split_offsets = (
            lines.groupBy("file_path", "split_start")
            .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
            .select("file_path", "split_start", offset.alias("offset"))
        )
        return (
            lines.join(split_offsets, ["file_path", "split_start"])
            .withColumn("line_no", col("line_id") + col("offset"))
            .filter(col("line_no") > 0)
            .select("file_path", "file_name", "line_no", *self.fields)
        )


def scan_load_files(
    spark: SparkSession,
    pattern: str,
    skip_incomplete: bool = False,
    required: Sequence[str] = RAW_LOAD_COLUMNS,
) -> CsvScan:
    """Read load exports, matching their three columns case-insensitively and in any order."""

    def locate_columns(header: Column) -> dict[str, Column]:
        lowercase_header = transform(header, lambda name: lower(name))
        return {
            name: array_position(lowercase_header, name) for name in RAW_LOAD_COLUMNS
        }

    return scan_csv_files(spark, pattern, locate_columns, required, skip_incomplete)


def scan_weather_files(
    spark: SparkSession, pattern: str, skip_incomplete: bool = False
) -> CsvScan:
    """Read weather files. ``timestamp`` falls back to the first column with "time" in its name."""

    def locate_columns(header: Column) -> dict[str, Column]:
        exact_pos = array_position(header, "timestamp")
        contains_time = transform(header, lambda name: lower(name).contains("time"))
        return {
            "timestamp": when(exact_pos > 0, exact_pos).otherwise(
                array_position(contains_time, True)
            ),
            **{name: array_position(header, name) for name in ("zone", *MEASURES)},
        }

    return scan_csv_files(
        spark, pattern, locate_columns, ["timestamp"], skip_incomplete
    )


def scan_csv_files(
    spark: SparkSession,
    pattern: str,
    locate_columns: ColumnLocator,
    required: Sequence[str],
    skip_incomplete: bool = False,
) -> CsvScan:
    """Read the files that match a glob pattern, resolving columns from each file's header.

    A file that is empty or lacks a required column fails the scan, unless ``skip_incomplete``.
    """
    text_df = _read_text_files(spark, pattern)
    positions = locate_columns(col("names"))
    missing = array(*(when(zeroifnull(name) == 0, name) for name in required))
    files = materialize(
        _list_input_files(text_df)
        .join(_find_headers(text_df), "file_path", "left")
        .withColumn("names", parse_header(col("header")))
        .withColumns(positions)
        .select(
            "file_path",
            array_compact(missing).alias("missing"),
            struct(xxhash64("header").alias("header_hash"), *positions).alias("layout"),
        )
    )

    file_name = substring_index("file_path", "/", -1).alias("file_name")
    skipped = files.filter(size("missing") > 0).select(
        "file_path", file_name, "missing"
    )
    if skip_incomplete:
        log_row_preview("Skipped files that lack columns", skipped)
    elif invalid_file := skipped.first():
        raise MissingColumnError(
            f"{invalid_file.file_name} lacks the columns {invalid_file.missing}"
        )

    layout = col("layout")
    lines = (
        _with_layout(_get_non_blank_lines(text_df), files.drop("missing"))
        .filter(array_min(array(*(layout[name] for name in required))) > 0)
        .withColumn("fields", split_csv(col("line")))
        .select(
            "file_path",
            file_name,
            *_LINE_POSITION_COLUMNS,
            (xxhash64("line") == layout["header_hash"]).alias("is_header"),
            *(_field_at(col("fields"), layout[name]).alias(name) for name in positions),
        )
    )
    return CsvScan(lines, list(positions), skipped)


def validate_headers_match(spark: SparkSession, path: str) -> None:
    """Raise unless all files under a path have the same columns in the same order."""
    headers = _find_headers(spark.read.text(path, lineSep="\n"))
    distinct_headers = headers.select(parse_header(lower("header"))).distinct().take(2)
    if len(distinct_headers) > 1:
        raise MissingColumnError(
            f"The headers in {path} differ: {distinct_headers[0][0]} and {distinct_headers[1][0]}"
        )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left after splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line has nothing but spaces and tabs before its LF or CRLF."""
    return line.rlike(r"^[ \t]*\r?\z")


def parse_header(line: Column) -> Column:
    """Split a header line into unquoted column names."""
    return transform(split_csv(line), unquote)


def _field_at(fields: Column, position: Column) -> Column:
    field = get(fields, position.cast("int") - 1)
    return when(~field.isin("", '""'), unquote(field))


def _read_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the matching files as text.

    Spark runs one listing task per glob match, so flat directories use ``pathGlobFilter`` instead.
    """
    if SharedPath(spark, pattern).count_matches():
        folder, _, name_glob = pattern.rpartition("/")
        is_flat = (
            folder
            and name_glob
            and not SharedPath(spark, f"{folder}/*/*").count_matches()
        )
        path, name_filter = (folder, name_glob) if is_flat else (pattern, None)
        text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=name_filter)
        if len(text_df._jdf.inputFiles()):
            return text_df
    raise NoDataError(f"No file matches {pattern}")


def _list_input_files(text_df: DataFrame) -> DataFrame:
    """Convert Spark's file listing to a DataFrame in the JVM. A scan would miss empty files."""
    spark = text_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(text_df._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(uris, spark._jvm.Encoders.STRING())
    return DataFrame(uri_dataset.toDF(), spark).select(_strip_uri_scheme(col("value")))


def _get_non_blank_lines(text_df: DataFrame) -> DataFrame:
    return text_df.filter(~is_blank(col("value"))).select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_id"),
        strip_trailing_cr(col("value")).alias("line"),
    )


def _find_headers(text_df: DataFrame) -> DataFrame:
    """Find each file's first non-blank line. Only one line per split is shuffled."""
    header = min_by("line", struct(*_LINE_POSITION_COLUMNS)).alias("header")
    file_headers = _get_non_blank_lines(text_df).groupBy("file_uri").agg(header)
    return file_headers.select(_strip_uri_scheme(col("file_uri")), "header")


def _with_layout(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each file's ``layout`` to its lines. The most common layout is inlined, not joined."""
    layout_counts = files.groupBy("layout").count().orderBy(desc("count"), "layout")
    most_common = layout_counts.first().layout.asDict()
    default_layout = struct(
        *(lit(value).cast("long").alias(name) for name, value in most_common.items())
    )
    lines_with_path = lines.select(
        _strip_uri_scheme(col("file_uri")), *_LINE_POSITION_COLUMNS, "line"
    )
    joined = join_lookup(
        lines_with_path,
        files.filter(col("layout") != default_layout),
        ["file_path"],
        "left",
    )
    return joined.withColumn("layout", coalesce("layout", default_layout))


def _strip_uri_scheme(uri: Column) -> Column:
    """Strip the URI scheme, which Spark formats differently in file listings and scans."""
    after_scheme = ltrim(substr(uri, instr(uri, "/")), lit("/"))
    return percent_decode(concat(lit("/"), after_scheme)).alias("file_path")

"""Read and write the zone map, a single JSON object mapping zone codes to ``[lat, lon]``.

In table form it has one entry per row: the raw ``zone`` and its ``coords`` as a JSON string. Reads
are parallelized across file splits. Writing a single file uses a single task, so a very large map
is better stored in table form.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    explode,
    from_json,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    row_number,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from zonewatt.errors import NoDataError
from zonewatt.filesystem import SharedPath, validate_overwrite_path
from zonewatt.functions.numbers import parse_decimal
from zonewatt.functions.text import strip
from zonewatt.reporting import log_row_preview
from zonewatt.schemas import POINT_KEY
from zonewatt.workspace import materialize

_SPLIT_KEY = ["file_path", "file_block_start"]


def read_zone_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a zone map file, keeping the last value for duplicate keys."""
    if not SharedPath(spark, path).count_matches():
        raise NoDataError(f"No zone map at {path}")
    parse_error = raise_error(lit(f"The zone map at {path} is not a JSON object"))
    entry = coalesce(from_json("member", "map<string,variant>"), parse_error)
    return (
        _read_json_members(spark, path)
        .select("file_path", "position", explode(entry).alias("zone", "coords"))
        .groupBy("zone")
        .agg(max_by(to_json("coords"), struct("file_path", "position")).alias("coords"))
    )


def _read_json_members(spark: SparkSession, path: str) -> DataFrame:
    """Split files on top-level commas and wrap each ``member`` as a standalone JSON object."""
    fragments = _with_parser_state(_read_json_fragments(spark, path))
    member_start = when(col("starts_member"), struct("file_block_start", "index"))
    last_starts = fragments.groupBy(*_SPLIT_KEY).agg(F.max(member_start).alias("start"))
    previous_starts = last_starts.select(
        *_SPLIT_KEY,
        F.max("start").over(_preceding_rows_window(_file_window())).alias("carried"),
    )
    position = coalesce(F.max(member_start).over(_split_window()), "carried")
    fragment = struct("file_block_start", "index", "value", "depth", "in_string")
    grouped = (
        fragments.join(broadcast(previous_starts), _SPLIT_KEY)
        .withColumn("position", position)
        .groupBy("file_path", "position")
        .agg(sort_array(collect_list(fragment)).alias("pieces"))
    )

    last_fragment = element_at("pieces", -1)
    is_first = (col("position.file_block_start") == 0) & (col("position.index") == 1)
    prefix = when(is_first, "").otherwise("{")
    suffix = repeat(lit("}"), last_fragment["depth"])
    text = array_join("pieces.value", ",")
    is_stray_comma = (~is_first | (last_fragment["depth"] != 0)) & ~text.rlike(
        r"[^{} \t\r\n]"
    )
    end_states = fragments.groupBy("file_path").agg(
        F.max(fragment.dropFields("value")).alias("end")
    )
    unterminated = end_states.filter(
        (col("end.depth") != 0) | col("end.in_string")
    ).select("file_path")
    member = when(~is_stray_comma, concat(prefix, text, suffix)).alias("member")
    members = grouped.select("file_path", "position", member)
    return members.unionByName(unterminated, allowMissingColumns=True)


def _read_json_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-delimited fragments, numbered by ``index`` within each file split.

    ``steps`` holds a fragment's nesting depth delta if its split starts outside or inside a string.
    """

    def get_depth_delta(text: Column) -> Column:
        no_strings = regexp_replace(text, '"[^"]*"?', "")
        return regexp_count(no_strings, lit(r"[\[{]")) - regexp_count(
            no_strings, lit(r"[\]}]")
        )

    no_escapes = regexp_replace("value", r"\\.", "")
    depth_deltas = array(
        get_depth_delta(no_escapes), get_depth_delta(concat(lit('"'), no_escapes))
    )
    has_odd_quotes = col("quotes_before") % 2 == 1
    return materialize(
        spark.read.text(path, lineSep=",")
        .select("_metadata.file_path", "_metadata.file_block_start", "value")
        .withColumn("index", monotonically_increasing_id())
        .withColumn("index", row_number().over(_split_window()))
        .withColumns(
            {"quotes": regexp_count(no_escapes, lit('"')), "steps": depth_deltas}
        )
        .withColumn("quotes_before", _sum_preceding("quotes", _split_window()))
        .withColumn(
            "steps", when(has_odd_quotes, reverse("steps")).otherwise(col("steps"))
        )
    )


def _with_parser_state(fragments: DataFrame) -> DataFrame:
    """Add ``depth`` and ``in_string`` as of each fragment's end, plus a ``starts_member`` flag.

    State is propagated across a file's splits using a summary table with one row per split.
    """
    summaries = fragments.groupBy(*_SPLIT_KEY).agg(
        F.sum("quotes").alias("quotes"),
        array(*(F.sum(col("steps")[parity]) for parity in (0, 1))).alias("steps"),
    )
    depth_delta = get("steps", "parity")
    split_states = summaries.withColumn(
        "parity", (_sum_preceding("quotes", _file_window()) % 2).cast("int")
    )
    split_states = split_states.select(
        *_SPLIT_KEY, "parity", _sum_preceding(depth_delta, _file_window()).alias("base")
    )
    quote_count = col("parity") + col("quotes_before")
    depth = col("base") + _sum_preceding(depth_delta, _split_window())
    return fragments.join(broadcast(split_states), _SPLIT_KEY).withColumns(
        {
            "starts_member": (depth <= 1) & (quote_count % 2 == 0),
            "depth": (depth + depth_delta).cast("int"),
            "in_string": (quote_count + col("quotes")) % 2 == 1,
        }
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("index")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("file_block_start")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_rows_window(window)), lit(0))


def write_zone_map(entries: DataFrame, path: str) -> None:
    """Write entries to a directory as a single JSON object file, one entry per line.

    A value that is not valid JSON is written as a JSON string, so it cannot corrupt other entries.
    """
    coords = col("coords")
    value = coalesce(_parse_strict_json(coords), coords.cast("variant"))
    entry_json = to_json(create_map("zone", value))
    members = entries.select(
        regexp_extract(entry_json, r"(?s)^\{(.*)\}\z", 1).alias("member")
    )
    n_members = entries.count()
    prefix = when(col("index") == 0, "{").otherwise(",")
    suffix = when(col("index") == n_members - 1, "}").otherwise("")
    indexed = members.repartition(1).withColumn("index", monotonically_increasing_id())
    lines = indexed.select(concat(prefix, "member", suffix))
    writer = (lines if n_members else entries.sparkSession.sql("SELECT '{}'")).write
    writer.mode("overwrite").text(validate_overwrite_path(entries.sparkSession, path))


def validate_zones(entries: DataFrame) -> DataFrame:
    """Parse entries into ``zone``, ``lat``, ``lon`` and ``valid`` columns.

    An entry is valid if it is an array that starts with two finite numbers, which may be written
    as strings. Ranges are not checked. Invalid entries are kept with null coordinates.
    """
    raw_coords = {
        name: try_variant_get("document", f"$[{index}]", "string")
        for index, name in enumerate(POINT_KEY)
    }
    is_valid = col("lat").isNotNull() & col("lon").isNotNull()
    parsed_coords = struct(
        *(parse_decimal(col(name)).alias(name) for name in POINT_KEY)
    )
    return (
        entries.withColumn("document", _parse_strict_json(col("coords")))
        .withColumns(raw_coords)
        .withColumns({name: strip(col(name)) for name in POINT_KEY})
        .select("zone", inline(array(parsed_coords)))
        .select("zone", *(when(is_valid, col(name)).alias(name) for name in POINT_KEY))
        .withColumn("valid", is_valid)
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a zone map file, logging entries with invalid coordinates."""
    zones = materialize(validate_zones(read_zone_entries(spark, path)))
    log_row_preview(
        "Zones with bad coordinates", zones.filter(~col("valid")).select("zone")
    )
    return zones


def _parse_strict_json(text: Column) -> Column:
    """Parse a JSON string, returning null if it is invalid.

    Spark stops after the first value and ignores trailing content, so the text must also
    parse as a single value when wrapped in an object.
    """
    wrapped = try_parse_json(concat(lit('{"value":['), text, lit('],"whole":true}')))
    is_fully_parsed = try_variant_get(wrapped, "$.whole", "boolean")
    has_one_value = try_variant_get(wrapped, "$.value[1]", "variant").isNull()
    return when(is_fully_parsed & has_one_value, try_parse_json(text))

"""A lookup join that handles skewed join keys on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from zonewatt.session import get_setting_bytes, get_shuffle_partitions

# A join emits all matches for a row in one task. Keys with a higher fan-out than this are salted.
MAX_COPIES = 500
# Approximate number of lookup rows per salt bucket of a hot key.
SLICE_ROWS = 100
_FIELD_BYTES = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a smaller, cheap-to-read lookup (inner, left, semi or anti).

    The lookup is broadcast only if its estimated size is within the session's broadcast threshold.
    Otherwise a regular join is used, and adaptive query execution splits keys with many input rows.
    That does not help high fan-out keys, whose skew is in the output. Only those keys are salted,
    in proportion to their match count, and lookup rows are never replicated across salts.
    """
    on = list(on)
    string_cols = (col(name).cast("string") for name in lookup.columns)
    row_bytes = octet_length(concat_ws("", *string_cols)) + _FIELD_BYTES * len(
        lookup.columns
    )
    stats = lookup.groupBy(*on).agg(
        F.sum(row_bytes).alias("_bytes"), count("*").alias("_rows")
    )
    lookup_bytes, max_fanout = stats.agg(F.sum("_bytes"), F.max("_rows")).first()
    threshold = get_setting_bytes(
        lookup.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    can_broadcast = (lookup_bytes or 0) <= threshold

    def join(
        left: DataFrame, right: DataFrame, keys: list[str], join_type: str
    ) -> DataFrame:
        return left.join(broadcast(right) if can_broadcast else right, keys, join_type)

    if how in ("semi", "anti") or (max_fanout or 0) <= MAX_COPIES:
        return join(df, lookup, on, how)

    hot_keys = stats.filter(col("_rows") > MAX_COPIES)
    hot_keys = hot_keys.select(*on, ceil(col("_rows") / SLICE_ROWS).alias("_slices"))
    salted_lookup = join(lookup, hot_keys, on, "inner").select(
        *lookup.columns, pmod(xxhash64(*lookup.columns), col("_slices")).alias("_slice")
    )
    salted = (
        join(df, hot_keys, on, "inner")
        .withColumn("_slice", explode(sequence(lit(0), col("_slices") - 1)))
        .drop("_slices")
        .repartition(get_shuffle_partitions(df.sparkSession), *on, "_slice")
    )
    unsalted = join(join(df, hot_keys, on, "anti"), lookup, on, how)
    return unsalted.unionByName(
        join(salted, salted_lookup, [*on, "_slice"], "inner").drop("_slice")
    )

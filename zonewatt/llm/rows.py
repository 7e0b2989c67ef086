"""Row replication and sampling that are deterministic regardless of partitioning or retries."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
)

from zonewatt.workspace import materialize

_COPIES_PER_ARRAY = 4_096


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Indices are generated one block at a time to limit memory use for large counts.
    """
    last_index = col(count_col).cast("long") - 1
    block_starts = sequence(lit(0), last_index, lit(_COPIES_PER_ARRAY))
    indices = sequence(
        col(index_col), least(col(index_col) + _COPIES_PER_ARRAY - 1, last_index)
    )
    return (
        df.filter(col(count_col) > 0)
        .withColumn(index_col, explode(block_starts))
        .withColumn(index_col, explode(indices))
    )


def sample_per_label(df: DataFrame, sample_size: int, max_labels: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per ``label``, taking the lowest hashes in ``lot``.

    Rows are deduplicated on ``label`` and ``lot``. The input is prefiltered to about twice the
    sample size before the shuffle. Raises ``ValueError`` for more than ``max_labels`` labels.
    """
    counts_df = df.groupBy("label").agg(approx_count_distinct("lot"))
    counts = counts_df.limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(f"The rows have more than {max_labels} different labels")
    fractions = {
        label: (2 * sample_size + 100) / max(count, 1) for label, count in counts
    }
    sample_key = uniform(col("lot"))
    candidates_df = materialize(
        df.filter(sample_key < _lookup_by_label(fractions)).dropDuplicates(
            ["label", "lot"]
        )
    )

    keys_by_label = defaultdict(list)
    for label, key in candidates_df.select("label", sample_key).collect():
        keys_by_label[label].append(key)
    cutoffs = {
        label: sorted(keys)[:sample_size][-1] for label, keys in keys_by_label.items()
    }
    return candidates_df.filter(sample_key <= _lookup_by_label(cutoffs))


def _lookup_by_label(values: Mapping[object, float]) -> Column:
    cases = (
        when(col("label").eqNullSafe(label), value) for label, value in values.items()
    )
    return coalesce(*cases, lit(0.0))

"""Source mixing to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean. Sampling evaluates the inverse CDF at a hash
of the document, so it needs no coordination and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    floor,
    greatest,
    length,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from zonewatt.llm.rows import uniform, unique_column_names, replicate_rows
from zonewatt.operators.joins import join_lookup
from zonewatt.workspace import materialize


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size`` in characters, target ``share`` and sampling ``rate`` per ``source``.

    Shares are proportional to ``weights``, where unlisted sources have weight 0. Without weights
    they are proportional to ``size ** (1 / temperature)``, which flattens the distribution. Shares
    sum to 1 over the sources present, and the expected output size is ``epochs`` times the input
    size. Null is treated as its own source, and null or empty text counts as one character.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(
        0 <= value < math.inf for value in values_to_check
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs not negative"
        )
    size = F.sum(greatest(length("text"), lit(1))).alias("size")
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    source_sizes = materialize(docs.groupBy("source").agg(size))
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    if total_weight == 0:
        raise ValueError("No source of the documents has a positive weight")
    share = weight / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return source_sizes.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, with_keys: bool = True
) -> DataFrame:
    """Resample and shuffle documents using per-source rates from :func:`compute_sampling_rates`.

    The result has the columns of ``docs``. ``with_keys`` adds a zero-based ``copy`` index and the
    ``shuffle_key`` used for sorting, overwriting columns with those names. Sampling depends on
    ``seed`` and the nullable ``doc_id`` and ``text``, so duplicate rows get the same copy count.
    Sources without a rate are dropped, and empty input returns an empty DataFrame.
    """
    temp_cols = unique_column_names(
        docs, "source", "table", "lot", "count", "copy", "key", "task"
    )
    source_col, cdf_col, hash_col, count_col, copy_col, shuffle_col, partition_col = (
        temp_cols
    )
    cdf_tables = rates.select(struct("source"), _poisson_cdf_table(col("rate"))).toDF(
        source_col, cdf_col
    )
    hashed = docs.withColumns(
        {source_col: struct("source"), hash_col: xxhash64(lit(seed), "doc_id", "text")}
    )
    with_counts = join_lookup(hashed, cdf_tables, [source_col]).withColumn(
        count_col, _quantile(col(cdf_col), uniform(col(hash_col)))
    )
    # Duplicate rows share shuffle keys. Break ties by input partition id to reduce sort skew.
    sort_keys = {
        shuffle_col: xxhash64(hash_col, copy_col),
        partition_col: spark_partition_id(),
    }
    mixed = (
        replicate_rows(with_counts, count_col, copy_col)
        .withColumns(sort_keys)
        .orderBy(*sort_keys)
    )
    if with_keys:
        mixed = mixed.withColumns(
            {"copy": col(copy_col), "shuffle_key": col(shuffle_col)}
        )
    return mixed.drop(*temp_cols)


def _quantile(cdf: Column, probability: Column) -> Column:
    """Return the smallest count whose normalized CDF value exceeds ``probability``."""
    threshold = probability * element_at(cdf["cumulative"], -1)
    return cdf["lowest"] + F.size(
        F.filter(cdf["cumulative"], lambda mass: mass <= threshold)
    )


def _poisson_cdf_table(rate: Column) -> Column:
    """Build an unnormalized Poisson CDF table starting at the count ``lowest``.

    The table spans ten standard deviations on either side of the mean; the remaining tail mass is
    below the sampling resolution. Masses are relative to the first entry because ``exp(-rate)``
    would underflow.
    """
    margin = 10 * sqrt(rate) + 15
    min_count = floor(greatest(rate - margin, lit(0.0)))
    max_count = ceil(rate + margin)
    masses = aggregate(
        sequence(min_count + 1, max_count),
        array(lit(1.0)),
        lambda acc, count: array_append(acc, element_at(acc, -1) * rate / count),
    )
    cumulative = aggregate(
        masses,
        array().cast("array<double>"),
        lambda acc, mass: array_append(
            acc, coalesce(try_element_at(acc, lit(-1)), lit(0.0)) + mass
        ),
    )
    return struct(min_count.alias("lowest"), cumulative.alias("cumulative"))

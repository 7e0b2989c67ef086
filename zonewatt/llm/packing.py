"""Length-bucketed sequence batching to minimize padding during training.

Dynamic programming over the sequence length histogram finds the bucket boundaries that minimize
padding. Each bucket is then split into batches that fit a token budget.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from zonewatt.llm.rows import replicate_rows
from zonewatt.llm.tasks import decode_texts, apply_text_udf
from zonewatt.llm.tokens import Tokenizer
from zonewatt.workspace import materialize

# Row numbers are assigned per shard so that no task has to sort a whole bucket. Shards are ranges
# of the shuffle key, so the shard count does not affect the result.
_SHARD_ROWS = 1_000_000
_MIN_SHARD_BITS, _MAX_SHARD_BITS = 8, 14
_SEQUENCE_KEYS = ("doc_id", "text_hash", "copy", "piece")


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Choose at most ``n_buckets`` padded lengths that minimize padding for a length histogram."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[b, i]: the minimum padded token count for the i shortest lengths using b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    bucket_start = np.zeros(min_cost.shape, dtype=np.int64)
    for stop, length in enumerate(lengths, start=1):
        costs = min_cost[:-1, :stop] + (cum_counts[stop] - cum_counts[:stop]) * length
        min_cost[1:, stop], bucket_start[1:, stop] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, stop = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(int(lengths[stop - 1]))
        stop = bucket_start[bucket, stop]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into sequences and assign each a batch and slot.

    Each document ends with an end-of-text token, so null or empty text is one token long.
    Documents longer than ``max_length`` are split into pieces without dropping tokens. Duplicate
    rows get a ``copy`` index and are assigned independently. Null ids are kept, other columns are
    ignored, and empty input returns an empty DataFrame.

    The result has one row per sequence: ``doc_id``, ``text_hash``, ``copy``, ``piece``,
    ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Batch
    ids are consecutive from 0, and sequences are shuffled using ``seed``. No batch exceeds
    ``token_budget`` after padding, and only the last batch in a bucket can be partial.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold one sequence"
        )
    sequences = _split_into_sequences(
        materialize(_count_tokens(docs, tokenizer)), max_length
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets)

    n_shards = sum(histogram.values()) // _SHARD_ROWS
    shard_bits = min(max(n_shards.bit_length(), _MIN_SHARD_BITS), _MAX_SHARD_BITS)
    lower_boundaries = F.filter(
        lit(boundaries).cast("array<int>"), lambda b: b < col("n_tokens")
    )
    shuffle_key = xxhash64(lit(seed), *_SEQUENCE_KEYS)
    sharded = sequences.withColumns(
        {
            "bucket": size(lower_boundaries),
            "lot": shuffle_key,
            "shard": shiftright(shuffle_key, 64 - shard_bits),
        }
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy("lot", *_SEQUENCE_KEYS)
    return (
        sharded.join(
            broadcast(_shard_layout(sharded, boundaries, token_budget)),
            ["bucket", "shard"],
        )
        .withColumn("place", col("first_place") + row_number().over(shard_window) - 1)
        .select(
            *_SEQUENCE_KEYS,
            "token_start",
            "n_tokens",
            "bucket",
            "padded_length",
            expr("first_batch + place div batch_rows").alias("batch_id"),
            (col("place") % col("batch_rows")).cast("int").alias("slot"),
        )
    )


def fill_sequences(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``input_ids``, padded with end-of-text tokens, to a full or filtered batch plan."""
    id_dtype = _token_id_dtype(tokenizer)

    def unpack(sequences: pa.Array) -> pa.Array:
        return _unpack_token_ids(sequences, id_dtype)

    input_ids = arrow_udf(unpack, "array<int>")(
        _pad_token_ids(col("packed_ids"), tokenizer)
    )
    tokenized = _with_packed_ids(plan, docs, tokenizer)
    return tokenized.select(*plan.columns, input_ids.alias("input_ids"))


def fill_batches(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build batches from a full or filtered batch plan.

    The result has ``batch_id``, ``bucket``, ``lengths`` and ``input_ids``. ``input_ids`` has one
    array per slot, right-padded with end-of-text tokens.
    """
    id_dtype = _token_id_dtype(tokenizer)

    def unpack(batches: pa.Array) -> pa.Array:
        return _to_list_array(
            _unpack_token_ids(batches.flatten(), id_dtype),
            batches.value_lengths().to_pylist(),
        )

    padded = transform("rows.packed_ids", lambda ids: _pad_token_ids(ids, tokenizer))
    return (
        _with_packed_ids(plan, docs, tokenizer)
        .repartition("batch_id")
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(
            sort_array(collect_list(struct("slot", "n_tokens", "packed_ids"))).alias(
                "rows"
            )
        )
        .select(
            "batch_id",
            "bucket",
            col("rows.n_tokens").alias("lengths"),
            arrow_udf(unpack, "array<array<int>>")(padded).alias("input_ids"),
        )
    )


def _with_packed_ids(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Add each sequence's unpadded token ids as bytes. Texts are tokenized before the shuffle."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_dtype = _token_id_dtype(tokenizer)
    piece_length = greatest("n_tokens", try_divide("token_start", "piece").cast("int"))
    piece_bytes = (plan.agg(F.max(piece_length)).first()[0] or 1) * id_dtype.itemsize

    def tokenize_and_split(texts: list[bytes]) -> list:
        encode = tokenizer_bc.value.encode_document
        encoded = (
            encode(text).astype(id_dtype).tobytes() for text in decode_texts(texts)
        )
        return [
            [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]

    pieces = apply_text_udf(
        docs.sparkSession, tokenize_and_split, "array<binary>", col("text")
    )
    tokens = docs.select("doc_id", "text", xxhash64("text").alias("text_hash")).select(
        "doc_id", "text_hash", posexplode_outer(pieces).alias("piece", "encoded")
    )
    # Unlike a join, a window matches null ids and needs no extra shuffle to deduplicate first.
    piece_window = Window.partitionBy("doc_id", "text_hash", "piece")
    return (
        plan.unionByName(tokens, allowMissingColumns=True)
        .withColumn("packed_ids", first("encoded", ignorenulls=True).over(piece_window))
        .filter(col("encoded").isNull() & col("packed_ids").isNotNull())
    )


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    """Return the smallest dtype that can hold any token id in an encoded document."""
    return np.min_scalar_type(tokenizer.end_of_text)


def _pad_token_ids(packed_ids: Column, tokenizer: Tokenizer) -> Column:
    pad = np.array(tokenizer.end_of_text, _token_id_dtype(tokenizer)).tobytes()
    return call_function("rpad", packed_ids, col("padded_length") * len(pad), lit(pad))


def _unpack_token_ids(sequences: pa.Array, id_dtype: np.dtype) -> pa.Array:
    packed = sequences.to_pylist()
    ids = np.frombuffer(b"".join(packed), id_dtype).astype(np.int32)
    return _to_list_array(
        pa.array(ids), [len(seq) // id_dtype.itemsize for seq in packed]
    )


def _to_list_array(values: pa.Array, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def _count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(texts: list[bytes]) -> list[int]:
        return [
            len(tokenizer_bc.value.encode_document(text))
            for text in decode_texts(texts)
        ]

    token_counts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        apply_text_udf(docs.sparkSession, count, "bigint", col("text")).alias(
            "doc_tokens"
        ),
    )
    return token_counts.groupBy(*token_counts.columns).agg(F.count("*").alias("copies"))


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    piece_counts = token_counts.withColumn(
        "pieces", ceil(col("doc_tokens") / max_length)
    )
    start = col("piece") * max_length
    return replicate_rows(
        replicate_rows(piece_counts, "copies", "copy"), "pieces", "piece"
    ).select(
        *_SEQUENCE_KEYS,
        start.alias("token_start"),
        least(col("doc_tokens") - start, lit(max_length)).cast("int").alias("n_tokens"),
    )


def _shard_layout(
    sharded: DataFrame, boundaries: list[int], token_budget: int
) -> DataFrame:
    """Compute each shard's row offset within its bucket, and each bucket's first batch id.

    The result has at most ``2 ** _MAX_SHARD_BITS`` rows per bucket, regardless of corpus size.
    """
    shard_counts = defaultdict(list)
    for bucket, shard, count in sharded.groupBy("bucket", "shard").count().collect():
        shard_counts[bucket].append((shard, count))

    layout, first_batch = [], 0
    for bucket, padded_length in enumerate(boundaries):
        batch_rows = token_budget // padded_length
        offset = 0
        for shard, count in sorted(shard_counts[bucket]):
            layout.append(
                (bucket, shard, offset, padded_length, batch_rows, first_batch)
            )
            offset += count
        first_batch += -(-offset // batch_rows)
    return sharded.sparkSession.createDataFrame(
        layout,
        "bucket int, shard bigint, first_place bigint, padded_length int, batch_rows int, "
        "first_batch bigint",
    )

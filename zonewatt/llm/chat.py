"""Convert multi-party dialogues into one training example per participant.

In a participant's example, that speaker is the assistant and everyone else is a named user. Only
the assistant's message tokens and end-of-turn marker contribute to the loss.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewatt.llm.tasks import CHUNK_BYTES, ship_package_to_workers
from zonewatt.llm.tokens import Tokenizer
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.ranking import with_global_row_number
from zonewatt.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLE_COLUMNS = (
    "part bigint, speaker string, n_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>, input_ids array<int>, loss_mask array<boolean>"
)
_INVALID_NAME_CHARS = re.compile(r"[\s<|>]+")


def render_perspectives(
    turns: DataFrame,
    tokenizer: Tokenizer,
    system_roles: Sequence[str] = ("system",),
    max_turns: int = 512,
    context_turns: int = 8,
) -> DataFrame:
    """Render the turns (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    ``role`` identifies the speaker. ``system_roles`` are rendered as system turns and get no
    example, so a system-only dialogue produces none. Dialogues longer than ``max_turns`` are split
    into consecutive parts of that size, each rendered for everyone who speaks in it. Later parts
    are prefixed with the first part's leading system turns and the preceding ``context_turns``
    turns. These repeated turns are excluded from the loss and from ``n_turns``.

    Turns are ordered by number (nulls first), then speaker, then text, and are not deduplicated.
    A null role becomes ``unknown``, null text becomes an empty string, and rows with a null
    ``conv_id`` form one dialogue. Other columns are ignored, and empty input produces no rows.

    The result has ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` with its ``loss_spans``
    (zero-based, end-exclusive character offsets), and ``input_ids`` with their ``loss_mask``.
    """
    if max_turns < 1 or context_turns < 0:
        raise ValueError("A part needs a turn, and its context cannot be negative")
    spark = turns.sparkSession
    ship_package_to_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    normalized = turns.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        coalesce(col("role").cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    utf8_columns = (make_valid_utf8(name).alias(name) for name in ("speaker", "text"))
    message = struct("is_new", "turn", *utf8_columns)
    parts = (
        _with_parts(normalized, system_roles, max_turns, context_turns)
        .groupBy("dialogue", "part")
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select("dialogue.conv_id", "part", "messages")
    )
    schema = StructType(
        [parts.schema["conv_id"], *StructType.fromDDL(_EXAMPLE_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, buffer_size = [], 0
        for part in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for example in _build_perspective_examples(
                part.pop("messages"), tokenizer_bc.value, system_roles
            ):
                examples.append(part | example)
                buffer_size += len(example["text"])
                if buffer_size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(examples, arrow_schema)
                    examples, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(examples, arrow_schema)

    return parts.mapInArrow(render, schema)


def _with_parts(
    turns: DataFrame, system_roles: Sequence[str], max_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn to a ``part`` (``is_new``) and copy it to parts that use it as context.

    Row numbering for long dialogues is distributed across tasks.
    """
    turn_counts = turns.groupBy("dialogue").count()
    long_dialogues = materialize(
        turn_counts.where(col("count") > max_turns).select("dialogue")
    )
    single_part_columns = {"part": lit(0).cast("long"), "is_new": lit(True)}
    unsplit_turns = join_lookup(
        turns, long_dialogues, ["dialogue"], "anti"
    ).withColumns(single_part_columns)
    if long_dialogues.isEmpty():
        return unsplit_turns
    to_split = join_lookup(turns, long_dialogues, ["dialogue"], "semi")
    sort_keys = [*turns.columns, "task"]
    numbered = with_global_row_number(
        to_split.withColumn("task", spark_partition_id()), sort_keys
    )
    non_system_position = when(
        ~col("speaker").isin(list(system_roles)), col("position")
    )
    bounds = materialize(
        numbered.groupBy("dialogue").agg(
            F.min("position").alias("first"),
            F.min(non_system_position).alias("first_spoken"),
            F.max("position").alias("last"),
        )
    )

    def part_at(position: str) -> Column:
        return expr(f"({position} - first) div {max_turns:d}")

    primary_part = part_at("position")
    is_system_prompt = (primary_part == 0) & (col("position") < col("first_spoken"))
    last_context_part = part_at(f"least(position + {context_turns:d}, last)")
    last_part = when(is_system_prompt, part_at("last")).otherwise(last_context_part)
    split_turns = (
        join_lookup(numbered, bounds, ["dialogue"])
        .withColumn("part", explode(sequence(primary_part, last_part)))
        .select(*turns.columns, "part", (col("part") == primary_part).alias("is_new"))
    )
    return unsplit_turns.unionByName(split_turns)


def _build_perspective_examples(
    messages: list[dict], tokenizer: Tokenizer, system_roles: Sequence[str]
) -> Iterator[dict]:
    speakers = dict.fromkeys(message["speaker"] for message in messages)
    default_roles = {
        name: (
            "system"
            if name in system_roles
            else f"user name={_INVALID_NAME_CHARS.sub('_', name)}"
        )
        for name in speakers
    }
    header_ids = {
        role: [tokenizer.turn_start, *tokenizer.encode(f"{role}\n")]
        for role in ("assistant", *default_roles.values())
    }
    bodies = [
        [*tokenizer.encode(message["text"]), tokenizer.turn_end] for message in messages
    ]
    newline_ids = tokenizer.encode("\n")

    new_speakers = [message["speaker"] for message in messages if message["is_new"]]
    for assistant in (
        name for name in dict.fromkeys(new_speakers) if name not in system_roles
    ):
        lines = []
        n_chars = 0
        spans = []
        ids = []
        mask = []
        for message, body in zip(messages, bodies):
            is_assistant = message["speaker"] == assistant
            in_loss = is_assistant and message["is_new"]
            role = "assistant" if is_assistant else default_roles[message["speaker"]]
            header = f"{TURN_START}{role}\n"
            content = message["text"] + TURN_END
            start = n_chars + len(header)
            if in_loss:
                spans.append({"start": start, "end": start + len(content)})
            lines.append(f"{header}{content}\n")
            n_chars += len(lines[-1])
            ids += header_ids[role] + body + newline_ids
            mask += (
                [False] * len(header_ids[role])
                + [in_loss] * len(body)
                + [False] * len(newline_ids)
            )
        yield {
            "speaker": assistant,
            "n_turns": len(new_speakers),
            "text": "".join(lines),
            "loss_spans": spans,
            "input_ids": ids,
            "loss_mask": mask,
        }

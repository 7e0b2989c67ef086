"""Pipeline that turns raw documents into padded training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and
processes the full output of the previous stage. All stages but the last preserve the columns of
``docs``, including extra columns of any name. Every stage processes texts without truncation and
returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.llm.language import LanguageModel, filter_by_language
from zonewatt.llm.mixing import mix_sources, compute_sampling_rates
from zonewatt.llm.packing import fill_sequences, plan_batches
from zonewatt.llm.queries import read_table
from zonewatt.llm.simhash import drop_near_duplicates
from zonewatt.llm.tokens import Tokenizer
from zonewatt.llm.toxicity import ToxicityModel, drop_toxic
from zonewatt.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    A null or empty text scores the same as any text without toxic terms. Rows with a null id are
    excluded from training but still scored. Duplicate rows are kept or dropped together, and a
    score of 0.5 or higher counts as toxic.
    """
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text cannot be identified as one of the corpus languages.

    Texts that are null, contain no letters or tie between languages are dropped. Rows with a null
    ``lang`` are excluded from training but still classified; if every ``lang`` is null, all rows
    are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one document per group of near-duplicates.

    Groups are connected components of fingerprints within Hamming distance 4. Null and blank texts
    form one group. Exactly one row with the smallest id is kept, with null ids ordered last.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as its own source, and a null or empty text counts as one character. Within a
    source, rows with the same id and text (including nulls) are sampled the same number of times.
    """
    return mix_sources(docs, compute_sampling_rates(docs), with_keys=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch, slot and padded ``input_ids`` to each sequence of each copy.

    A null or empty text becomes one end-of-text token, and a long text is split into several
    sequences. Duplicate rows are numbered as copies, null ids are kept, and other columns are
    ignored.
    """
    tokenizer = Tokenizer.from_file()
    return fill_sequences(plan_batches(docs, tokenizer), docs, tokenizer)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Corpus operators with production settings, run on a directory of ``<name>.parquet`` tables.

Where all or part of a result can be expressed in SQL, the equivalent DuckDB SQL follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    lower,
    lpad,
    size,
    sort_array,
)

from zonewatt.llm.chat import render_perspectives
from zonewatt.llm.embedding_dedup import group_similar_embeddings
from zonewatt.llm.language import LanguageModel, identify_languages
from zonewatt.llm.license_signatures import SIGNATURES, Signature
from zonewatt.llm.licenses import scan_licenses
from zonewatt.llm.mixing import mix_sources, compute_sampling_rates
from zonewatt.llm.neighbours import nearest_neighbours
from zonewatt.llm.packing import fill_batches, plan_batches
from zonewatt.llm.simhash import assign_simhash_groups
from zonewatt.llm.tokens import Tokenizer
from zonewatt.llm.toxicity import ToxicityModel, score_toxicity
from zonewatt.llm.url_filter import SiteRule, classify_urls

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Phrases that are reported wherever they occur, even inside a more specific license statement.
BASE_PHRASES = (
    Signature("mit", "mit", "under the mit license", "base", 80),
    Signature("apache-2", "apache", "apache license version 2", "base", 80),
    Signature("cc-by-nc", "nc", "cc by nc", "base", 80),
)
QUERY_ID_DIVISOR = 50


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into padded, length-bucketed batches, one row per batch."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file()
    return fill_batches(plan_batches(docs, tokenizer), docs, tokenizer)


def poisson_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site rule, falling back to URL terms if no rule matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "n_hits", "soft_weight"
    )


SITE_RULE_VERDICTS_SQL = """
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT page_id, host, path,
       arg_max(site || prefix, length(site || prefix)) AS rule,
       arg_max(verdict, length(site || prefix)) AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with tokens and loss masks."""
    return render_perspectives(
        read_table(spark, data_dir, "conversations"), Tokenizer.from_file()
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(2, 4)
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_score").alias("score"),
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score the toxicity of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licenses and base phrase positions for each document."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), SIGNATURES + BASE_PHRASES
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["evidence"] == "base"
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


BASE_PHRASE_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words))
                   IF words[i + 1] = phrase[1]
                      AND words[i + 1 : i + len(phrase)] = phrase]) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings transitively at a 0.9 cosine threshold, keeping the first of each group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by SimHash (four-word shingles, Hamming distance up to 4)."""
    groups_df = assign_simhash_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )

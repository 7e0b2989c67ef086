"""Tests for the corpus pipeline stages, run end to end and in isolation on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from zonewatt.llm.queries import read_table
from zonewatt.workspace import materialize

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_labels(spark, tmp_path_factory):
    """A data directory whose only toxic labels belong to a null id and a missing document."""
    data_dir = str(tmp_path_factory.mktemp("odd_labels"))
    rows = [(1, 0), (5, 0), (5, 0), (6, None), (None, 1), (99, 1)]
    labels = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    labels.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


@pytest.fixture(scope="module")
def ids_after(spark, odd_docs, odd_labels):
    """Run one stage on the edge-case rows, assert that none is modified, and count output ids."""
    docs = materialize(
        with_conflicting_columns(
            odd_docs, "toxicity", "lang_pred", "fingerprint", "copy"
        )
    )

    def run_stage(name: str) -> Counter:
        result = STAGES[name](spark, docs, odd_labels)
        rows = result.collect()
        assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
        return Counter(row.doc_id for row in rows)

    return run_stage


def test_each_stage_handles_its_target_rows_and_keeps_clean_documents(
    spark, small_tables
):
    docs = read_table(spark, small_tables, "documents")
    labelled_df = docs.join(read_table(spark, small_tables, "labels"), "doc_id")
    clean_doc = (
        labelled_df.filter("toxic = 0 AND quality = 1").orderBy(-docs.n_chars).first()
    )
    # Synthetic rows: an obfuscated insult, texts with no language, an exact and a near duplicate.
    injected = {
        -1: f"{clean_doc.text} you 1d10t",
        -2: None,
        -3: "1 2 3",
        10**6: clean_doc.text,
    }
    injected[10**6 + 1] = f"{clean_doc.text} end"
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    extra_docs = spark.createDataFrame(rows * 2, docs.schema).coalesce(1)
    docs = with_conflicting_columns(docs.union(extra_docs), "copy")

    id_counts = {
        "input": Counter(row.doc_id for row in docs.select("doc_id").collect())
    }
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, small_tables))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs = result.filter("piece = 0") if name == "packing" else result
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert [
        injected.keys() & counts.keys() for counts in list(id_counts.values())[1:4]
    ] == [
        {-2, -3, 10**6, 10**6 + 1},
        {10**6, 10**6 + 1},
        set(),
    ]
    clean_ids = {
        row.doc_id for row in labelled_df.filter("toxic = 0 AND quality = 1").collect()
    }
    assert len(clean_ids & id_counts["language_id"].keys()) >= 0.97 * len(clean_ids)
    assert id_counts["source_mixing"].keys() < id_counts["simhash_near_dedup"].keys()
    assert max(id_counts["source_mixing"].values()) > 1
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_toxicity_filter_keeps_edge_case_rows(ids_after, odd_docs):
    assert ids_after("toxicity") == Counter(
        doc_id for (doc_id,) in collect_sorted_rows(odd_docs, "doc_id")
    )


def test_language_filter_drops_texts_without_letters_and_keeps_unlabelled_prose(
    ids_after,
):
    id_counts = ids_after("language_id")
    assert id_counts >= Counter([None, 5, 5, 6, 9]) and id_counts.keys().isdisjoint(
        {1, 2, 3, 4}
    )


def test_deduplicates_blank_texts_and_identical_rows(ids_after):
    assert ids_after("simhash_near_dedup") == Counter([None, -8, 1, 4, 5, 9, 10])


def test_mixing_upsamples_small_null_source_and_samples_duplicates_equally(ids_after):
    id_counts = ids_after("source_mixing")
    assert min(id_counts[3], id_counts[6]) > 10
    assert id_counts[5] > 0 and id_counts[5] % 2 == 0


def test_packing_assigns_unique_slots_to_edge_case_rows(spark, odd_docs, odd_labels):
    plan = STAGES["packing"](
        spark, with_conflicting_columns(odd_docs, "copy", "slot"), odd_labels
    ).collect()
    first_piece_counts = Counter(row.doc_id for row in plan if row.piece == 0)
    assert first_piece_counts == Counter(
        doc_id for (doc_id,) in collect_sorted_rows(odd_docs, "doc_id")
    )
    assert [row.n_tokens for row in plan if row.doc_id in (1, 2)] == [1, 1]
    assert sum(row.n_tokens for row in plan if row.doc_id == 9) > 120_000
    assert len({(row.batch_id, row.slot) for row in plan}) == len(plan)


def test_packed_copies_decode_to_original_text(spark, odd_docs, odd_labels, tokenizer):
    docs = odd_docs.filter("doc_id IS NULL OR doc_id < 9")
    packed = STAGES["packing"](spark, docs, odd_labels).collect()
    assert all(len(row.input_ids) == row.padded_length for row in packed)
    decoded = Counter((row.doc_id, tokenizer.decode(row.input_ids)) for row in packed)
    assert decoded == Counter((row.doc_id, row.text or "") for row in docs.collect())

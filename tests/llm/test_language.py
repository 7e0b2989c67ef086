"""Tests for cross-parsing against substring search, and for held-out language ID accuracy."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    DOC_SCHEMA,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from zonewatt.llm import queries
from zonewatt.llm.language import (
    LanguageModel,
    Reference,
    identify_languages,
    filter_by_language,
)


def count_phrases_by_search(text, excerpts):
    count = 0
    while text:
        length = 1
        while length < len(text) and any(
            text[: length + 1] in excerpt for excerpt in excerpts
        ):
            length += 1
        count, text = count + 1, text[length:]
    return count


def count_phrases_by_automaton(texts, excerpts):
    offsets, _, phrase_counts = LanguageModel({"x": Reference.of(excerpts)}).parse(
        texts
    )
    return np.add.reduceat(phrase_counts[:, 0], offsets).tolist()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=3
    ),
    st.lists(
        st.text("abéz", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=4
    ),
)
def test_automaton_phrase_counts_match_substring_search(excerpts, texts):
    texts = [texts[-1] * 50, *texts, texts[0] * 30]
    assert count_phrases_by_automaton(texts, excerpts) == [
        count_phrases_by_search(t, excerpts) for t in texts
    ]


def test_phrases_span_chunks_but_not_texts():
    long_text = generate_text(1, 600).encode()
    assert count_phrases_by_automaton(
        [long_text, long_text[:512], long_text[512:]], [long_text]
    ) == [1, 1, 1]
    # Parses of a periodic text never resynchronize, so each chunk depends on all previous chunks.
    assert count_phrases_by_automaton([b"a" * 7_000, b"a" * 7_001], [b"a" * 7]) == [
        1_000,
        1_001,
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 60, "bb": 20, "cc": 2}
    rows = [
        (n, generate_text(100 + n, 200, lang), lang, "web")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [(0, None, "dd", "web"), (0, "123", "dd", "web"), (0, "text", None, "web")]
    return spark.createDataFrame(rows, DOC_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(
        with_conflicting_columns(labelled, "start", "text_hash"), sample_excerpts=40
    )


def test_sampling_bounds_model_size_and_preserves_rare_languages(model):
    assert list(model.references) == ["aa", "bb", "cc"]
    assert all(
        2**reference.phrase_bits < 41 * 2 * 256
        for reference in model.references.values()
    )
    for lang in SYLLABLES:
        predictions = model.predict(
            [generate_text(n, 8, lang).upper() for n in range(30)]
        )
        assert {language for language, _, _ in predictions} == {lang}


def test_mixed_text_score_is_dominant_language_share_of_full_text(model):
    [(language, score, _)] = model.predict(
        [generate_text(1, 4_000, "aa") + " " + generate_text(2, 9_000, "bb")]
    )
    assert (language, score) == ("bb", pytest.approx(0.75, abs=0.03))


def test_tie_resolves_to_first_language():
    reference = Reference.of([b" ka ki "])
    assert LanguageModel({"a": reference, "b": reference}).predict(["ka"])[0][:2] == (
        "a",
        0.5,
    )


def test_handles_edge_case_texts(model, odd_docs):
    docs = with_conflicting_columns(odd_docs, "lang_pred", "lang_score")
    actual = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "lang_score"
    )
    expected = ["bb", "aa", "und", "und", "und", "und", "aa", "aa", "aa", "aa"]
    assert [language for _, language, _ in actual[:-1]] == expected
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score in actual
    )
    filtered_df = filter_by_language(docs.filter("NOT doc_id <=> 10"), model, ["aa"])
    assert collect_sorted_rows(filtered_df, "doc_id", "lang_pred") == [
        (n, "clash") for n in (-8, 5, 5, 6, 9)
    ]


def test_fit_and_predict_handle_empty_input(no_docs, model):
    assert LanguageModel.fit(no_docs).predict(["ka"]) == [("und", 0.0, None)]
    assert identify_languages(no_docs, model).collect() == []


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(labelled, max_languages=2)


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    docs = queries.read_table(spark, small_tables, "documents")
    masked_lang = when(queries.is_in_fold(2, 4), "hidden").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.language_predictions(spark, str(tmp_path))
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert "hidden" not in {row.lang_pred for row in rows}
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97

"""Test decoding against brute-force search, and toxicity scoring by held-out accuracy.

The insults and their obfuscated variants are synthetic test data.
"""

import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from zonewatt.llm import queries
from zonewatt.llm.deobfuscation import (
    CharacterModel,
    count_ngrams,
    build_lattice,
    deobfuscate_texts,
)
from zonewatt.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity

WORDS = "you are a good cook and i will see the idiom , idiot stupid loser scum"
CHARACTER_MODEL = CharacterModel.from_counts(count_ngrams([WORDS] * 50))


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("You 1D10T!", "you idiot!"),
        ("10s3r and $cum", "loser and scum"),
        ("a s t u p i d cook", "a stupid cook"),
        ("i.d.i.o.t, l - o - s - e - r", "idiot, loser"),
        ("you id iot and a lo ser", "you idiot and a loser"),
        ("s t  u p     i d", "stupid"),
        ("a stu \t\n pid cook", "a stupid cook"),
        ("1d 10t, l o  5 e   r", "idiot, loser"),
        ("you are a good cook and i will see", "you are a good cook and i will see"),
        ("stuuuuupid goooood cook", "stupid good cook"),
        ("st*pid id!ot", "stupid idiot"),
        ("l\u043eser stu\u200bpid", "loser stupid"),
        (
            "I will see 2024 cooks, 3.5 or 1 0 0 ***",
            "i will see 2024 cooks, 3.5 or 1 0 0 ***",
        ),
        ("ссора о море", "ссора о море"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(disguised, restored):
    assert CHARACTER_MODEL.restore(["i d", disguised, "", "o t"]) == [
        "i d",
        restored,
        "",
        "o t",
    ]


@settings(deadline=None, max_examples=25)
@given(st.text("o01d.", min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(span):
    costs = {}
    for path in product(*build_lattice(span)):
        text = "".join(candidate for candidate, _ in path)
        cost = sum(cost for _, cost in path) + CHARACTER_MODEL.cost(text)
        costs[text] = min(cost, costs.get(text, cost))
    assert costs[CHARACTER_MODEL.decode(span)] == pytest.approx(
        min(costs.values()), abs=1e-3
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["id", "iot", "i ot", "stu", "p id", "a lo", "s er"]),
        min_size=1,
    )
)
def test_whitespace_decoding_matches_single_lattice(phrases):
    fragments = " ".join(phrases).split()
    # Use uneven spacing, because evenly spaced letters have different channel costs.
    spans = [
        span
        for n, fragment in enumerate(fragments)
        for span in (" " * (1 + n % 2), fragment)
    ][1:]
    assert CHARACTER_MODEL.restore(["".join(spans)]) == [CHARACTER_MODEL.decode(*spans)]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("a1* .\0İ!")))
def test_batched_texts_are_restored_independently(texts):
    assert CHARACTER_MODEL.restore(texts) == [
        CHARACTER_MODEL.restore([text])[0] for text in texts
    ]


def test_with_fragments_keeps_fragments_of_merged_words():
    assert CHARACTER_MODEL.restore(["you id iot!"], with_fragments=True) == [
        "you idiot id iot!"
    ]


@pytest.fixture(scope="module")
def model(spark):
    insults = ["idiot", "l0ser", "grobnak", "grobnek", "grobnuk", "loser"]
    texts = [
        f"{generate_text(n, 30)} {insults[n % 6] if n < 60 else 'cook'} ka"
        for n in range(300)
    ]
    labels = [(n, int(n < 60)) for n in range(300)] + [
        (0, 0),
        (61, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", enumerate(texts)), "toxic"
    )
    labels = make_df(spark, "doc_id bigint, toxic int", labels)
    return ToxicityModel.fit(docs.coalesce(2), labels, sample_per_class=150)


def test_learns_words_and_stems_and_detects_obfuscated_variants(model):
    toxic = [
        "you 1d10t",
        "L O S E R",
        "grobnik",
        generate_text(0, 50_000) + " idiooooot.",
    ]
    clean = ["an idiom", "closer", "cook", generate_text(0, 50_000)]
    assert [score >= 0.5 for score, _ in model.judge(toxic + clean)] == [True] * 4 + [
        False
    ] * 4
    assert set(model.lexicon.probabilities) == {"idiot", "loser", "grobn*"}


def test_detects_insults_split_by_whitespace(model):
    predictions = model.judge(["ka id iot", "lo ser ka", "i d  i o    t", "ka cook to"])
    assert [terms for _, terms in predictions] == [["idiot"], ["loser"], ["idiot"], []]


def test_lexicon_excludes_rare_words_from_toxic_near_duplicates(spark):
    rare_words = " ".join(map("".join, product("bcdfg", "aeiou", "lmnpr", "aeiou")))
    texts = [f"{rare_words} idiot {n}" for n in range(20)]
    texts += [f"{generate_text(n, 9)} {'idiot' * (n < 20)}" for n in range(200)]
    docs = make_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    model = ToxicityModel.fit(docs, docs.selectExpr("doc_id", "doc_id < 40 AS toxic"))
    assert set(model.lexicon.probabilities) == {"idiot"}


def generate_words(n_words):
    letters = product("bcdfghjlpv", "aeiou", "bcdfghjlpvwxz", "bcdfghjlpvwxz")
    return list(map("".join, letters))[:n_words]


def fit_toxicity_model(spark, toxic, clean):
    docs = make_df(spark, "doc_id bigint, text string", enumerate(toxic + clean))
    return ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", f"doc_id < {len(toxic)} AS toxic")
    )


def test_many_long_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    # Each word has five stems, for 5,400 terms in total.
    rare_words = [word + "alemo" for word in generate_words(900)]
    toxic = [
        " ".join([*rare_words[: n % 900], generate_text(n, 2), *rare_words[n % 900 :]])
        for n in range(2_000)
    ]
    toxic += [f"{generate_text(n, 30)} idiot" for n in range(20)]
    model = fit_toxicity_model(
        spark, toxic, [generate_text(n, 30) for n in range(20, 320)]
    )
    assert model.judge(["you idiot"])[0][0] >= 0.5
    assert model.judge([" ".join(rare_words)])[0][1] == []


def test_learns_all_insults_from_large_vocabulary(spark):
    insults = generate_words(5_200)
    toxic = [
        f"{prefix} {insult}" for insult in insults for prefix in ("ka", "ki", "to")
    ]
    clean = product(["ka", "ki", "to", "mu", "ra", "shi", "no"], repeat=5)
    clean = [
        f"{syllables[0]} {''.join(syllables)} {syllables[1]}" for syllables in clean
    ]
    assert (
        set(insults)
        <= fit_toxicity_model(spark, toxic, clean).lexicon.probabilities.keys()
    )


def test_edge_case_texts_get_background_score_and_are_not_dropped(model, odd_docs):
    docs = with_conflicting_columns(odd_docs, "toxicity", "restored_text")
    scores = collect_sorted_rows(score_toxicity(docs, model), "toxicity", "toxic_terms")
    assert scores == [(pytest.approx(model.lexicon.background), [])] * 11
    restored = deobfuscate_texts(docs.filter("doc_id < 3"), model.characters)
    assert collect_sorted_rows(restored, "restored_text") == [("",), ("",), ("ka ki",)]
    docs_with_insult = docs.withColumn(
        "text", expr("if(doc_id = 5, text || ' 1diot', text)")
    )
    assert (
        collect_sorted_rows(drop_toxic(docs_with_insult, model), "toxicity")
        == [("clash",)] * 9
    )


def test_fit_and_score_handle_empty_input(no_docs):
    model = ToxicityModel.fit(no_docs, no_docs.selectExpr("doc_id", "1 AS toxic"))
    assert model.judge(["1d10t"]) == [(0.0, [])]
    assert score_toxicity(no_docs, model).collect() == []


def test_scores_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    tables_dir = f"{sample_folder}/sf0.1"
    labels = queries.read_table(spark, tables_dir, "labels")
    flipped_label = when(queries.is_in_fold(0, 5), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tables_dir}/documents.parquet")
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    # The labels are noisy: some garbled toxic texts contain no insult, and some clean texts do.
    assert np.mean([row.predicted for row in held_out if row.toxic == 1]) >= 0.9
    assert (
        np.mean([row.predicted for row in held_out if row.toxic == row.quality == 1])
        >= 0.97
    )
    assert np.mean([row.predicted for row in held_out if row.toxic == 0]) <= 0.02

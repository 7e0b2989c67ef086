"""Toxicity scoring on deobfuscated text.

A single insult makes a text of any length toxic, so the classifier is a noisy-OR model: each term
present independently makes the text toxic with some probability. Terms are words and word prefixes
of the deobfuscated text. All are learned from labels; there is no built-in blocklist.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    lit,
    substring,
    transform,
    when,
    xxhash64,
)

from zonewatt.llm.deobfuscation import CharacterModel, replace_non_letters
from zonewatt.llm.minhash import group_near_duplicates, sketch
from zonewatt.llm.rows import sample_per_label
from zonewatt.llm.tasks import decode_texts, apply_text_udf
from zonewatt.workspace import materialize

PREFIX_LENGTHS = range(4, 9)
PREFIX_WILDCARD = "*"

# (label, terms, number of sampled texts with both). Near duplicates share a total count of 1.
TermPattern = tuple[bool, list[str], float]

_TEXT_FEATURES_TYPE = "struct<words: array<string>, sketch: binary>"
_SCORE_TYPE = "struct<toxicity: double, toxic_terms: array<string>>"
# Pseudocount of clean texts added to every term, which suppresses terms seen by chance.
_PRIOR_CLEAN_TEXTS = 2.0
# A strong term occurs in almost no clean texts, and this is statistically significant.
_STRONG_TERM_MAX_CLEAN_TEXTS = 2
_STRONG_TERM_MAX_P_VALUE = 3e-5
# If the sample has very few clean texts, a term's absence from them is uninformative.
_STRONG_TERM_MAX_TOXIC_SHARE = 0.9
_EM_ITERATIONS = 300
_MIN_TERM_PROBABILITY = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Terms and the probability that each makes a text toxic.

    A term is a word, or a prefix followed by ``PREFIX_WILDCARD``, matching one or more letters.
    """

    probabilities: dict[str, float]
    background: float = 0.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.probabilities:
            automaton.add_word(
                f" {term[:-1]}" if term.endswith(PREFIX_WILDCARD) else f" {term} ", term
            )
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[str]:
        """Return the sorted, distinct terms found in a space-delimited text."""
        padded = f" {text} "
        matches = self._automaton.iter(padded) if self.probabilities else ()
        return sorted(
            {
                t
                for end, t in matches
                if not t.endswith(PREFIX_WILDCARD) or padded[end + 1] != " "
            }
        )

    def score(self, terms: list[str]) -> float:
        """Return the noisy-OR probability of toxicity from ``terms`` and the background rate."""
        clean_prob = 1 - self.background
        for term in terms:
            clean_prob *= 1 - self.probabilities[term]
        return 1 - clean_prob


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text and a lexicon for scoring it."""

    characters: CharacterModel
    lexicon: Lexicon

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_per_class: int = 20_000
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs`` and the lexicon on the labelled ones.

        ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``. Terms are
        learned from at most ``sample_per_class`` documents per class. Every term with enough
        support is fitted, with no limit on lexicon size. Null labels and labels with no matching
        document are ignored. Conflicting labels resolve to toxic, and exact and near duplicates
        of a text count once per label. Without labels every score is 0.
        """
        char_model = CharacterModel.fit(docs)
        sample_df, weights = _sample_by_label(docs, labels, sample_per_class)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

        def extract_features(texts: list[bytes]) -> list[tuple[list[str], bytes]]:
            deobfuscated = replace_non_letters(
                broadcast_model.value.restore(decode_texts(texts), with_fragments=True)
            )
            return [
                (list(dict.fromkeys(text.split())), sketch(text))
                for text in deobfuscated
            ]

        features = apply_text_udf(
            docs.sparkSession, extract_features, _TEXT_FEATURES_TYPE, col("text")
        )
        features_df = sample_df.withColumns(
            {"example": xxhash64("label", "text"), "reading": features}
        )
        examples = _with_near_duplicate_groups(
            materialize(features_df.select("example", "label", "reading.*"))
        )
        candidates = _count_candidate_terms(examples, weights)
        patterns = _count_term_patterns(examples, list(candidates))
        return cls(
            char_model,
            _fit_noisy_or(patterns, weights, _find_strong_terms(candidates, patterns)),
        )

    def judge(self, texts: list[str]) -> list[tuple[float, list[str]]]:
        """Return the toxicity score and matched terms for each text."""
        deobfuscated = self.characters.restore(texts, with_fragments=True)
        matched_terms = map(self.lexicon.find, replace_non_letters(deobfuscated))
        return [(self.lexicon.score(terms), terms) for terms in matched_terms]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full, deobfuscated ``text``, adding ``toxicity`` (0 to 1) and ``toxic_terms``.

    Null or empty texts have no terms and get the background score. Existing columns with these
    names are overwritten. All rows are preserved, including duplicates, and there is no shuffle.
    Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: list[bytes]) -> list[tuple]:
        return broadcast_model.value.judge(decode_texts(texts))

    prediction = apply_text_udf(
        docs.sparkSession, score_texts, _SCORE_TYPE, col("text")
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("toxicity", "toxic_terms")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with columns unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_clean(texts: list[bytes]) -> list[bool]:
        return [
            score < threshold
            for score, _ in broadcast_model.value.judge(decode_texts(texts))
        ]

    return docs.filter(
        apply_text_udf(docs.sparkSession, is_clean, "boolean", col("text"))
    )


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a text sample stratified by ``label`` and each label's inverse sampling rate.

    Sampling shuffles only ids. The sampled ids, at most ``2 * sample_size``, are broadcast.
    """
    labelled_df = materialize(
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    counts = dict(labelled_df.groupBy("label").count().collect())
    sampled_ids_df = sample_per_label(
        labelled_df.withColumn("lot", xxhash64("doc_id")), sample_size, max_labels=2
    )
    sample_df = docs.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")
    weights = {
        label: max(counts.get(label, 0) / sample_size, 1.0) for label in (False, True)
    }
    return sample_df.select("label", "text").distinct(), weights


def _with_near_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each example's near-duplicate ``group`` and ``copies``, the group's size for its label.

    Only fixed-size MinHash sketches are collected to the driver, one per sampled text.
    """
    sketch_table = (
        examples.select("example", "label", "sketch").toArrow().sort_by("example")
    )
    groups = group_near_duplicates(sketch_table["sketch"].to_pylist())
    group_keys = list(zip(groups, sketch_table["label"].to_pylist()))
    group_sizes = Counter(group_keys)
    group_table = pa.table(
        {
            "example": sketch_table["example"],
            "group": pa.array(groups, pa.int64()),
            "copies": pa.array([group_sizes[key] for key in group_keys], pa.int64()),
        }
    )
    return examples.join(
        broadcast(examples.sparkSession.createDataFrame(group_table)), "example"
    )


def _count_candidate_terms(
    examples: DataFrame, weights: dict[bool, float]
) -> dict[str, tuple[int, int]]:
    """Return (toxic, clean) text counts for terms that occur repeatedly and mostly in toxic texts.

    Each near-duplicate group counts as one text, so duplicates do not inflate a term's support.
    """
    prefixes = (
        transform(
            F.filter("words", lambda word: F.length(word) > length),
            lambda word: concat(substring(word, 1, length), lit(PREFIX_WILDCARD)),
        )
        for length in PREFIX_LENGTHS
    )
    terms = array_distinct(concat("words", *prefixes))
    # Texts without duplicates share a null group, allowing partial aggregation before the shuffle.
    group = when(col("copies") > 1, col("group")).alias("group")
    n_texts = when(col("group").isNull(), col("count")).otherwise(1)
    counts_df = (
        examples.select("label", group, explode(terms).alias("term"))
        .groupBy("term", "label", "group")
        .count()
        .groupBy("term")
        .agg(
            F.sum(when(col("label"), n_texts).otherwise(0)).alias("toxic"),
            F.sum(when(~col("label"), n_texts).otherwise(0)).alias("clean"),
        )
        .filter(col("toxic") >= 2)
        .filter(col("toxic") * weights[True] > col("clean") * weights[False])
    )
    term_counts = {
        term: (n_toxic, n_clean) for term, n_toxic, n_clean in counts_df.collect()
    }
    # A prefix that matches no more toxic texts than a longer term would only add false positives.
    redundant_prefixes = {
        prefix
        for term, (n_toxic, _) in term_counts.items()
        for prefix in (
            term[:length] + PREFIX_WILDCARD
            for length in PREFIX_LENGTHS
            if length < len(term)
        )
        if prefix != term
        and prefix in term_counts
        and term_counts[prefix][0] == n_toxic
    }
    return {
        term: counts
        for term, counts in term_counts.items()
        if term not in redundant_prefixes
    }


def _find_strong_terms(
    term_counts: dict[str, tuple[int, int]], patterns: list[TermPattern]
) -> set[str]:
    """Find terms that occur almost exclusively in toxic texts, with statistical significance.

    Near duplicates are not independent evidence; otherwise every rare word in a duplicated toxic
    text would qualify. A text therefore counts only if it differs in most terms from each one
    already counted, and a term's support is capped at its number of near-duplicate groups.
    """
    n_texts = sum(count for _, _, count in patterns)
    toxic_share = sum(count for label, _, count in patterns if label) / max(n_texts, 1)
    if toxic_share > _STRONG_TERM_MAX_TOXIC_SHARE:
        return set()
    strong_terms = set()
    support_by_term = defaultdict(list)
    for terms in (set(terms) for label, terms, _ in patterns if label):
        for term in terms - strong_terms:
            (n_toxic, n_clean), support = term_counts[term], support_by_term[term]
            is_independent = (
                len(terms & other) < len(terms ^ other) for other in support
            )
            if (
                n_clean <= _STRONG_TERM_MAX_CLEAN_TEXTS
                and len(support) < n_toxic
                and all(is_independent)
            ):
                support.append(terms)
                p_value = math.comb(
                    len(support) + n_clean, n_clean
                ) * toxic_share ** len(support)
                if p_value <= _STRONG_TERM_MAX_P_VALUE:
                    strong_terms.add(term)
    return strong_terms


def _count_term_patterns(
    examples: DataFrame, candidates: list[str]
) -> list[TermPattern]:
    """Count the sampled texts by label and matched terms."""
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(
        Lexicon(dict.fromkeys(candidates, 0.0))
    )

    def find_terms(texts: list[bytes]) -> list[list[str]]:
        return [broadcast_lexicon.value.find(text) for text in decode_texts(texts)]

    matched_terms = apply_text_udf(
        examples.sparkSession, find_terms, "array<string>", array_join("words", " ")
    )
    patterns_df = (
        examples.withColumn("terms", matched_terms)
        .groupBy("label", "terms", "copies")
        .count()
    )
    return sorted(
        (label, terms, count / copies)
        for label, terms, copies, count in patterns_df.collect()
    )


def _fit_noisy_or(
    patterns: list[TermPattern], weights: dict[bool, float], strong_terms: set[str]
) -> Lexicon:
    """Fit the noisy-OR term probabilities by expectation-maximization (EM).

    EM splits responsibility for a toxic text among its terms. Insults tend to co-occur, which would
    drive most of their probabilities to zero, so ``strong_terms`` are floored at their smoothed
    toxic rate. The background is modelled as an empty term, "", present in every text.
    """
    if not patterns:
        return Lexicon({})
    entries = [
        (row, term)
        for row, (_, row_terms, _) in enumerate(patterns)
        for term in ("", *row_terms)
    ]
    rows = np.array([row for row, _ in entries])
    terms, columns = np.unique(
        np.array([term for _, term in entries], object), return_inverse=True
    )
    weighted_counts = np.array([count * weights[label] for label, _, count in patterns])
    toxic_counts = weighted_counts * [label for label, _, _ in patterns]
    term_totals = (
        np.bincount(columns, weighted_counts[rows])
        + _PRIOR_CLEAN_TEXTS * weights[False]
    )

    probs = np.bincount(columns, toxic_counts[rows]) / term_totals
    min_probs = probs * [term in strong_terms for term in terms]
    for _ in range(_EM_ITERATIONS):
        predicted = -np.expm1(np.bincount(rows, np.log1p(-probs)[columns]))
        scaled_counts = toxic_counts / np.maximum(predicted, 1e-12)
        probs = np.maximum(
            probs * np.bincount(columns, scaled_counts[rows]) / term_totals, min_probs
        )

    term_probs = dict(zip(terms.tolist(), probs.tolist()))
    background = term_probs.pop("")
    return Lexicon(
        {t: p for t, p in term_probs.items() if p >= _MIN_TERM_PROBABILITY}, background
    )

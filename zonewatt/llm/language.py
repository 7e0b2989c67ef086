"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, in a
single pass using the reference's suffix automaton. Encoding a phrase costs log2 of the reference
length in bits, so the phrase count estimates the cross entropy. The predicted language is the one
that needs the fewest bits.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    length,
    lit,
    sequence,
    sort_array,
    substring,
    xxhash64,
)

from zonewatt.llm.rows import sample_per_label
from zonewatt.llm.tasks import decode_texts, apply_text_udf

UNDETERMINED = "und"
EXCERPT_CHARS = 256
# Texts are split into segments of this many bytes, which are parsed as one vectorized batch.
SEGMENT_BYTES = 512
# Greedy parses from different start offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64

_PREDICTION_TYPE = (
    "struct<lang_pred: string, lang_score: double, bits_per_byte: double>"
)
# All transition tables are rebuilt for each chunk of text, so large chunks amortize the cost.
_CHUNK_BYTES = 2 << 20
_LETTER = r"\p{L}"
_SPACE = ord(" ")
# ASCII letters and non-ASCII bytes map to themselves; all other bytes are word separators.
_SYMBOLS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# Separates the excerpts of a reference. UTF-8 never uses it, so no phrase spans two excerpts.
_GAP = b"\xff"
# Bits of evidence needed to double the odds. Phrase counts are discrete and overstate the evidence.
_BITS_PER_DOUBLING = 4.0


def normalize(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase words, separated and surrounded by single spaces."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_SYMBOLS).split(), b""]) for text in lowercased
    ]


class TextSegments:
    """Segments of non-empty texts, laid out for vectorized parsing one byte position at a time.

    ``firsts`` holds the index of each text's first segment. ``steps[i]`` holds byte ``i`` of every
    segment long enough to have one, in ``longest_first`` order. ``lead_in`` holds the warm-up bytes
    that precede each segment, in the same layout.
    """

    def __init__(self, texts: list[bytes]):
        text_lengths = np.array([len(text) for text in texts])
        stops = np.cumsum(text_lengths)
        n_segments = -(-text_lengths // SEGMENT_BYTES)
        self.firsts = np.cumsum(n_segments) - n_segments
        text_ids = np.repeat(np.arange(len(texts)), n_segments)
        offsets = (np.arange(len(text_ids)) - self.firsts[text_ids]) * SEGMENT_BYTES
        self._joined = b"".join(texts)
        self._starts = (stops - text_lengths)[text_ids] + offsets
        self.lengths = np.minimum(stops[text_ids] - self._starts, SEGMENT_BYTES)
        self.is_sequel = offsets > 0

        self.longest_first = np.argsort(-self.lengths, kind="stable")
        lengths = self.lengths[self.longest_first]
        starts = self._starts[self.longest_first]
        n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
        symbols = np.frombuffer(self._joined, dtype=np.uint8)
        self.steps = [
            symbols[index:].take(starts[:count]) for index, count in enumerate(n_active)
        ]
        self.lead_in = [
            symbols.take(starts + offset, mode="clip")
            for offset in range(-_WARMUP_BYTES, 0)
        ]

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, index: int) -> bytes:
        return self._joined[
            self._starts[index] : self._starts[index] + self.lengths[index]
        ]


@dataclass(frozen=True)
class Reference:
    """The suffix automaton of a language's reference text, as (state, byte, next state) edges."""

    edges: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, excerpts: Iterable[bytes]) -> "Reference":
        """Build the automaton online in linear time (Blumer et al., 1985)."""
        text = _GAP.join(excerpts)
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, dtype=np.int32).T.copy(), math.log2(len(text) + 256))

    def count_phrases(self, segments: TextSegments) -> np.ndarray:
        """Count the phrases that start in each segment under a greedy parse of the full text.

        All segments are parsed at once, each starting from the state reached after its warm-up
        bytes. The few whose predecessor ends in a different state are reparsed, so counts are exact.
        """
        table, columns = self._transitions()

        def parse_batch(states: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
            states, phrase_counts = states[segments.longest_first], np.zeros_like(
                states
            )
            for step in steps:
                entries = table.take(states[: len(step)] + columns.take(step))
                phrase_counts[: len(step)] += entries & 1
                np.right_shift(entries, 1, out=states[: len(step)])
            return np.stack([states, phrase_counts])[
                :, np.argsort(segments.longest_first)
            ]

        def parse_segment(state: int, segment: bytes) -> tuple[int, int]:
            transitions = memoryview(table)
            byte_to_column = memoryview(columns)
            n_phrases = 0
            for byte in segment:
                entry = transitions[state + byte_to_column[byte]]
                state = entry >> 1
                n_phrases = n_phrases + (entry & 1)
            return state, n_phrases

        warmup_states, _ = parse_batch(
            np.zeros(len(segments), dtype=table.dtype), segments.lead_in
        )
        end_states, phrase_counts = parse_batch(
            warmup_states * segments.is_sequel, segments.steps
        )
        warmup_states = warmup_states.tolist()
        end_states = end_states.tolist()
        for index in np.flatnonzero(segments.is_sequel).tolist():
            if warmup_states[index] != end_states[index - 1]:
                end_states[index], phrase_counts[index] = parse_segment(
                    end_states[index - 1], segments[index]
                )
        return phrase_counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a flat transition table with a row per state and a column per known byte.

        Each entry is twice the offset of the next row, plus 1 if the byte starts a new phrase, as
        it does whenever it cannot extend the current one. Only one language's table is held in
        memory at a time.
        """
        sources, symbols, targets = self.edges
        is_known = np.bincount(symbols, minlength=256) > 0
        columns = (np.cumsum(is_known) * is_known).astype(np.int32)
        width = int(columns.max()) + 1
        is_root_edge = sources == 0
        entries = 2 * width * targets + is_root_edge
        restart_row = np.ones(width, dtype=np.int32)
        restart_row[columns[symbols[is_root_edge]]] = entries[is_root_edge]
        table = np.tile(restart_row, targets.max() + 1)
        table[sources * width + columns[symbols]] = entries
        return table, columns


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one reference automaton per language name."""

    references: dict[str, Reference]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_excerpts: int = 400,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Texts are split into excerpts of ``EXCERPT_CHARS`` characters, and ``sample_excerpts`` per
        language are sampled by hash; duplicate texts count once. Raises an error if there are more
        than ``max_languages`` languages. Together, these two limits bound the model size.
        """
        valid_docs = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        starts = sequence(lit(1), length("text"), lit(EXCERPT_CHARS))
        excerpts = (
            valid_docs.select("lang", "text", xxhash64("text").alias("text_hash"))
            .withColumn("start", explode_outer(starts))
            .select(
                col("lang").cast("string").alias("label"),
                xxhash64("text_hash", "start").alias("lot"),
                substring("text", col("start"), EXCERPT_CHARS)
                .cast("binary")
                .alias("excerpt"),
            )
        )
        sample = sample_per_label(excerpts, sample_excerpts, max_languages)
        texts_by_lang = (
            sample.groupBy("label").agg(sort_array(collect_list("excerpt"))).collect()
        )
        return cls(
            {
                lang: Reference.of(normalize(pa.array(decode_texts(texts))))
                for lang, texts in sorted(texts_by_lang)
            }
        )

    def parse(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse full normalized texts against every language's reference.

        Returns the index of each text's first segment, and each segment's length and phrase counts.
        """
        segments = TextSegments(texts)
        phrase_counts = [
            reference.count_phrases(segments) for reference in self.references.values()
        ]
        return segments.firsts, segments.lengths, np.column_stack(phrase_counts)

    def predict(self, texts: list[str]) -> list[tuple[str, float, float | None]]:
        """Return each text's language of lowest cross entropy, its score, and its bits per byte.

        The score estimates the fraction of the text in that language, as the length-weighted mean
        of the language's probability in each segment. Short and mixed-language texts both score low.
        """
        undetermined = (UNDETERMINED, 0.0, None)
        if not (self.references and texts):
            return [undetermined] * len(texts)
        text_array = pa.array(texts, pa.large_string())
        first_segments, lengths, phrase_counts = self.parse(normalize(text_array))
        bits = phrase_counts * [
            reference.phrase_bits for reference in self.references.values()
        ]
        odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_DOUBLING)
        expected_bytes = odds / odds.sum(axis=1, keepdims=True) * lengths[:, None]

        segment_stats = (lengths, bits, expected_bytes)
        text_lengths, bits, expected_bytes = (
            np.add.reduceat(values, first_segments) for values in segment_stats
        )
        best_indices = np.arange(len(texts)), bits.argmin(axis=1)
        languages = np.array(list(self.references), dtype=object)[best_indices[1]]
        scores = expected_bytes[best_indices] / text_lengths
        bits_per_byte = bits[best_indices] / text_lengths
        has_letter = pc.match_substring_regex(text_array, _LETTER).to_pylist()
        predictions = zip(languages, scores.tolist(), bits_per_byte.tolist())
        return [
            pred if is_valid else undetermined
            for pred, is_valid in zip(predictions, has_letter)
        ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text`` and add ``lang_pred``, ``lang_score`` and ``bits_per_byte``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Tied languages split the score, and the first by name is returned. Existing
    columns with the same names are replaced. All rows are preserved, including duplicates, and no
    shuffle is needed. Empty input yields an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes]) -> list[tuple]:
        return broadcast_model.value.predict(decode_texts(texts))

    prediction = apply_text_udf(
        docs.sparkSession, predict, _PREDICTION_TYPE, col("text"), _CHUNK_BYTES
    )
    return docs.withColumns(
        {
            name: prediction[name]
            for name in ("lang_pred", "lang_score", "bits_per_byte")
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.55,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in ``languages`` (default: all model languages).

    A row is dropped if its text is ``und``, or so short or mixed that it scores below ``min_score``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    allowed_languages = set(model.references if languages is None else languages)

    def matches_language(texts: list[bytes]) -> list[bool]:
        predictions = broadcast_model.value.predict(decode_texts(texts))
        return [
            language in allowed_languages and score >= min_score
            for language, score, _ in predictions
        ]

    predicate = apply_text_udf(
        docs.sparkSession, matches_language, "boolean", col("text"), _CHUNK_BYTES
    )
    return docs.filter(predicate)

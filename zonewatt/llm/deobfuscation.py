"""Deobfuscate leetspeak, inserted spacing and repeated characters with a noisy-channel model.

Each character in a candidate span has a few possible decodings, each with a channel cost. The
Viterbi algorithm finds the lattice path that minimizes the channel cost plus the cost under a
character language model, so "1d10t" becomes "idiot" while "good" keeps its double letter.
Whitespace can also be deleted at a cost, so "id iot" is joined while "an idiot" is left unchanged.
"""

import heapq
import math
import string
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonewatt.llm.tasks import (
    decode_texts,
    apply_text_udf,
    ship_package_to_workers,
    iter_text_chunks,
)

# Maps a character to the letters it may represent: leetspeak, then Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{"9": "g", "@": "a", "$": "s", "€": "e", "!": "il", "|": "il", "+": "t"},
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "к": "k",
        "м": "m",
        "о": "o",
        "р": "p",
        "ѕ": "s",
    },
    **{"т": "t", "х": "x", "у": "y", "α": "a", "ε": "e", "ι": "i", "ο": "o", "υ": "u"},
}
# Characters that may be inserted into a word: punctuation, a masking asterisk, and invisible ones.
FILLER_CHARS = ".-_~^*\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log probabilities (natural log).
_SUBSTITUTION_COST = 1.0
_MASK_COST = 2.0
_SYMBOL_IN_WORD_COST = 7.0
_FILLER_COST = 1.0
_BREAK_IN_SPELLING_COST = 2.0
# A lower split cost would join harmless adjacent words into offensive ones.
_SPLIT_COST = 7.0
_DOUBLING_COST = 7.0
_ELONGATION_COST = 0.3
# Maximum number of contexts kept per Viterbi step. Only runs of masked letters exceed it.
_BEAM_WIDTH = 64

# The model predicts one of 32 symbols from the previous three in the word. Symbol 0 is a word
# boundary, 1 to 26 are a to z, and all other letters share the last five.
_SYMBOL_BITS, _ORDER = 5, 4
_N_SYMBOLS = 1 << _SYMBOL_BITS
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)

_WORD = 1
_LATIN = 2
_DOUBT = 4
_FILLER = 8
_OPENER = 16
_SPACE = 32
_MAX_GAP = 3
_TEXT_SEPARATOR = "\0" * (_MAX_GAP + 1)
_MAX_CACHE_CHARS = 2_000_000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = np.where(
        np.char.isalpha(code_points.view("U1")), 27 + code_points % 5, 0
    ).astype(np.uint8)
    symbols[_code_points(string.ascii_lowercase)] = np.arange(1, 27)
    return symbols


@cache
def _build_deobfuscated_symbol_table(choice: int) -> np.ndarray:
    symbols = _build_symbol_table().copy()
    letters = "".join(options[choice] for options in CHAR_SUBSTITUTIONS.values())
    symbols[_code_points("".join(CHAR_SUBSTITUTIONS))] = symbols[_code_points(letters)]
    return symbols


@cache
def _build_char_class_table() -> np.ndarray:
    flags = np.where(_build_symbol_table() > 0, _WORD, 0).astype(np.uint8)
    flags[_code_points(string.ascii_lowercase)] |= _LATIN
    flags[_code_points("".join(CHAR_SUBSTITUTIONS))] = _WORD | _DOUBT
    flags[_code_points("!|+")] = _OPENER
    flags[_code_points(FILLER_CHARS)] = _FILLER
    flags[np.char.isspace(np.arange(len(flags), dtype=np.uint32).view("U1"))] = _SPACE
    return flags


def replace_non_letters(texts: list[str]) -> list[str]:
    """Replace every non-letter character with a space."""
    code_points = _code_points("".join(texts))
    cleaned = (
        np.where(_build_symbol_table().take(code_points), code_points, ord(" "))
        .tobytes()
        .decode("utf-32-le")
    )
    stops = np.cumsum([len(text) for text in texts]).tolist()
    return [cleaned[stop - len(text) : stop] for text, stop in zip(texts, stops)]


def count_ngrams(texts: list[str]) -> np.ndarray:
    """Count character 4-grams: each symbol with up to three preceding symbols of the same word."""
    symbols = _build_symbol_table().take(
        _code_points(_TEXT_SEPARATOR.join(["", *texts, ""]).lower())
    )
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = np.ones(len(ngrams), dtype=bool)
    for lag in range(1, _ORDER):
        prev_symbols = symbols[_ORDER - 1 - lag : -lag]
        in_word &= prev_symbols > 0
        ngrams |= (prev_symbols * in_word).astype(np.int32) << (lag * _SYMBOL_BITS)
    counts = np.bincount(ngrams, minlength=_N_CONTEXTS * _N_SYMBOLS)
    counts[0] = 0
    return counts


def find_candidate_spans(
    text: str, gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Find the spans of a lowercase text that may have a lower-cost decoding than the original.

    A candidate contains a letter from a to z plus one of: a substituted character, a repeated
    character, fillers between letters, at least three evenly spaced characters, or whitespace whose
    removal may gain more than it costs. Each span is returned as the start and stop offsets of its
    fragments, which are separated by that removable whitespace.
    """
    code_points = _code_points(f" {text} ")
    flags = _build_char_class_table().take(code_points)
    flags[:-1][(flags[:-1] == _OPENER) & (flags[1:] & _WORD > 0)] = _WORD | _DOUBT
    flags[1:][code_points[1:] == code_points[:-1]] |= _DOUBT
    boundaries = np.flatnonzero(np.diff(flags & _WORD > 0)) + 1
    if not len(boundaries):
        return iter(())
    starts, stops = boundaries[::2], boundaries[1::2]

    gaps = starts[1:] - stops[:-1]
    is_short_gap = gaps <= _MAX_GAP
    is_single_char = stops - starts == 1
    gap_flags = (
        flags[stops[:-1]] & flags[stops[:-1] + gaps // 2] & flags[starts[1:] - 1]
    )
    # Key each gap between single characters by its first character and width. Other gaps get 0.
    is_spaced = is_short_gap & is_single_char[:-1] & is_single_char[1:]
    gap_keys = np.pad((code_points[stops[:-1]] * (_MAX_GAP + 1) + gaps) * is_spaced, 1)
    is_evenly_spaced = is_spaced & (
        (gap_keys[:-2] == gap_keys[1:-1]) | (gap_keys[2:] == gap_keys[1:-1])
    )
    is_intraword = (is_short_gap & (gap_flags & _FILLER > 0)) | is_evenly_spaced
    flags[stops[:-1][is_intraword]] |= _DOUBT

    is_whitespace = np.bitwise_and.reduceat(flags, boundaries)[1:-1:2] & _SPACE > 0
    is_removable = is_intraword | is_whitespace
    keep_mask = np.ones(len(boundaries) + 1, dtype=bool)
    keep_mask[2:-1:2] = ~is_removable
    compacted = code_points[
        np.repeat(keep_mask, np.diff(boundaries, prepend=0, append=len(code_points)))
    ]
    join_offsets = starts[1:][is_removable] - np.cumsum(gaps[is_removable])
    variants = (
        _build_deobfuscated_symbol_table(choice).take(compacted) for choice in (0, -1)
    )
    is_split = np.zeros(len(gaps), dtype=bool)
    is_split[is_removable] = (
        np.maximum(*(gain_fn(variant, join_offsets) for variant in variants))
        > _SPLIT_COST
    )
    # Do not join an isolated pair of single characters, such as initials.
    is_linked = np.pad(is_split | is_intraword, 1)
    is_split &= (
        is_linked[:-2] | is_linked[2:] | ~(is_single_char[:-1] & is_single_char[1:])
    )

    boundaries = boundaries[
        np.pad(np.repeat(~is_intraword, 2), 1, constant_values=True)
    ]
    span_bounds = np.flatnonzero(
        np.pad(~is_split[~is_intraword], 1, constant_values=True)
    )
    span_flags = np.bitwise_or.reduceat(
        np.bitwise_or.reduceat(flags, boundaries)[::2], span_bounds[:-1]
    )
    is_candidate = ((span_flags & _DOUBT > 0) | (np.diff(span_bounds) > 1)) & (
        span_flags & _LATIN > 0
    )
    offsets = (boundaries - 1).tolist()
    candidates = zip(
        span_bounds[:-1][is_candidate].tolist(), span_bounds[1:][is_candidate].tolist()
    )
    return (offsets[2 * start : 2 * stop] for start, stop in candidates)


def build_lattice(*parts: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's (candidate, channel cost) pairs. An empty candidate is a deletion.

    Odd-indexed parts are the whitespace between fragments, which is kept or deleted as a unit.
    """
    for index, part in enumerate(parts):
        yield from (
            [[(part, 0.0), ("", _SPLIT_COST)]]
            if index % 2
            else _build_fragment_lattice(part)
        )


def _build_fragment_lattice(fragment: str) -> Iterator[list[tuple[str, float]]]:
    symbol_cost = _SYMBOL_IN_WORD_COST if any(map(str.isalpha, fragment)) else 0.0
    for index, char in enumerate(fragment):
        is_elongated = char * 3 in fragment[max(index - 2, 0) : index + 3]
        if char in CHAR_SUBSTITUTIONS or char == "*":
            letters = CHAR_SUBSTITUTIONS.get(char, ["", *string.ascii_lowercase])
            cost = _MASK_COST if char == "*" else _SUBSTITUTION_COST
            candidates = [
                (char, 0.0 if char.isalpha() or is_elongated else symbol_cost)
            ]
            candidates += [(letter, cost) for letter in letters]
        elif char.isalpha():
            candidates = [(char, 0.0)]
        elif (
            char
            in fragment[max(index - 2, 0) : index] + fragment[index + 1 : index + 3]
        ):
            # A separator that repeats nearby usually marks a spelled-out word, not a word boundary.
            candidates = [("", 0.0), (char, _BREAK_IN_SPELLING_COST)]
        else:
            candidates = [(char, 0.0), ("", _FILLER_COST)]
        if index and char == fragment[index - 1]:
            candidates.append(
                ("", _ELONGATION_COST if is_elongated else _DOUBLING_COST)
            )
        yield candidates


class CharacterModel:
    """A character 4-gram language model of words, with a Viterbi decoder."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._memo: dict[str | tuple[str, ...], tuple[str, str]] = {}
        self._memo_chars = 0

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit on n-gram counts from every full ``text``. At most 32 ** 4 distinct n-grams exist."""
        ship_package_to_workers(docs.sparkSession)

        def count_partition_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
            )
            counts = sum(
                (count_ngrams(decode_texts(chunk)) for chunk in chunks),
                count_ngrams([]),
            )
            ngrams = np.flatnonzero(counts)
            yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

        texts = docs.select(col("text").cast("binary"))
        partial_counts = texts.mapInArrow(
            count_partition_ngrams, "gram bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = count_ngrams([])
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from :func:`count_ngrams` output, smoothed by Witten-Bell interpolation."""
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, _ORDER + 1):
            order_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (order_counts + n_distinct * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        return cls(-np.log(probs).astype(np.float32).ravel())

    def cost(self, text: str) -> float:
        """Return the negative log probability of the words in a text."""
        return float(count_ngrams([text]) @ self._costs)

    def joining_gains(
        self, symbols: np.ndarray, join_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the maximum cost saved by removing the word boundary before each join offset.

        Only three symbols on either side matter, and other join points in that window are tried
        both joined and split. For plain letters, a join that gains less than it costs is therefore
        never on an optimal path.
        """
        window = _ORDER - 1
        symbols, join_offsets = np.pad(symbols, window), join_offsets + window
        is_join_point = np.zeros(len(symbols), dtype=bool)
        is_join_point[join_offsets] = True

        def iter_lookahead_costs(
            positions: np.ndarray, context: np.ndarray | int
        ) -> Iterator[np.ndarray]:
            cost = 0.0
            for lookahead in range(window):
                if lookahead:
                    yield cost + self._costs.take(context << _SYMBOL_BITS)
                symbol = symbols.take(positions + lookahead).astype(np.int32)
                ngram = context << _SYMBOL_BITS | symbol
                cost = cost + self._costs.take(ngram)
                context = ngram % _N_CONTEXTS * (symbol > 0)
            yield cost

        gains = np.full(len(join_offsets), -np.inf, dtype=np.float32)
        contexts = np.zeros(len(join_offsets), dtype=np.int32)
        in_word = np.ones(len(join_offsets), dtype=bool)
        for lag in range(1, _ORDER):
            prev_symbols = symbols.take(join_offsets - lag)
            in_word &= prev_symbols > 0
            contexts |= (prev_symbols * in_word).astype(np.int32) << (
                (lag - 1) * _SYMBOL_BITS
            )
            indices = np.flatnonzero(
                is_join_point[join_offsets - lag] | (lag == window)
            )
            positions, context, best_gains = (
                join_offsets[indices],
                contexts[indices],
                gains[indices],
            )
            boundary_cost = self._costs.take(context << _SYMBOL_BITS)
            cost_pairs = zip(
                iter_lookahead_costs(positions, 0),
                iter_lookahead_costs(positions, context),
            )
            for lookahead, (split_cost, joined_cost) in enumerate(cost_pairs, start=1):
                is_valid = is_join_point[positions + lookahead] | (lookahead == window)
                best_gains = np.maximum(
                    best_gains,
                    np.where(
                        is_valid, boundary_cost + split_cost - joined_cost, -np.inf
                    ),
                )
            gains[indices] = best_gains
        return gains

    def decode(self, *parts: str) -> str:
        """Return the lowest-cost decoding of a span, given in parts as for :func:`build_lattice`."""
        costs = memoryview(self._costs)
        symbols = memoryview(_build_symbol_table())
        # Maps each context to the cost of its best path and that path as a linked list.
        paths = {0: (0.0, None)}
        for candidates in (*build_lattice(*parts), [(" ", 0.0)]):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbol = symbols[ord(candidate[0])] if candidate else 0
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    if symbol or (candidate and context):
                        ngram = context << _SYMBOL_BITS | symbol
                        cost = cost + costs[ngram]
                        context = ngram % _N_CONTEXTS if symbol else 0
                    if cost < next_paths.get(context, (math.inf,))[0]:
                        next_paths[context] = (cost, (candidate, path))
            if len(next_paths) > _BEAM_WIDTH:
                next_paths = dict(
                    heapq.nsmallest(
                        _BEAM_WIDTH, next_paths.items(), key=lambda item: item[1][0]
                    )
                )
            paths = next_paths

        path, backtrace = paths[0][1][1], []
        while path:
            candidate, path = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))

    def restore(self, texts: list[str], with_fragments: bool = False) -> list[str]:
        """Lowercase each text and decode all of its candidate spans.

        ``with_fragments`` appends the individual fragments after each joined span, so that an
        incorrect join does not hide any of them from a search.
        """
        joined = _TEXT_SEPARATOR.join(text.replace("\0", " ") for text in texts).lower()
        parts, cursor = [], 0
        for offsets in find_candidate_spans(joined, self.joining_gains):
            if len(offsets) == 2:
                span = joined[offsets[0] : offsets[1]]
            else:
                span = tuple(joined[start:stop] for start, stop in pairwise(offsets))
            parts += (joined[cursor : offsets[0]], self._readings(span)[with_fragments])
            cursor = offsets[-1]
        return (
            "".join([*parts, joined[cursor:]]).split(_TEXT_SEPARATOR) if texts else []
        )

    def _readings(self, span: str | tuple[str, ...]) -> tuple[str, str]:
        """Return the decoded span, both alone and followed by any fragments that were joined."""
        if cached := self._memo.get(span):
            return cached
        if self._memo_chars > _MAX_CACHE_CHARS:
            self._memo, self._memo_chars = {}, 0
        parts = (span,) if isinstance(span, str) else span
        decoded, fragments = self.decode(*parts), []
        if len(parts) > 1 and decoded != "".join(parts):
            fragments = [self._readings(fragment)[0] for fragment in parts[::2]]
        self._memo[span] = (decoded, " ".join([decoded, *fragments]))
        self._memo_chars += sum(map(len, parts)) * min(len(parts), 3)
        return self._memo[span]


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a lowercase ``restored_text`` column, replacing any existing column of that name.

    Null texts yield empty strings. All rows are preserved, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore(texts: list[bytes]) -> list[str]:
        return broadcast_model.value.restore(decode_texts(texts))

    restored = apply_text_udf(docs.sparkSession, restore, "string", col("text"))
    return docs.withColumn("restored_text", restored)

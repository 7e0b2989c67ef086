"""License detection using an ordered list of signature rules.

Text is normalized to words, so matching ignores case, punctuation and line breaks. A rule's regex
runs only on texts that contain its keyword, so most texts skip regex matching entirely.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from zonewatt.llm.license_signatures import SIGNATURES, Signature
from zonewatt.llm.tasks import apply_text_udf

_SCAN_TYPE = (
    "struct<n_words: bigint, detections: array<struct<first_word: bigint, end_word: bigint, "
    "label: string, evidence: string, priority: int, suppressed: boolean>>>"
)
# Words are runs of digits, ASCII letters and non-ASCII bytes. Only A-Z are lowercased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match with zero-based word offsets. ``end_word`` is exclusive."""

    first_word: int
    end_word: int
    label: str
    evidence: str
    priority: int
    suppressed: bool = True


class Scanner:
    """A license scanner with precompiled rules indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._signatures = list(signatures)
        self._patterns = [
            re.compile(f" (?:{s.pattern})(?= )".encode()) for s in signatures
        ]
        self._gates = defaultdict(list)
        for rule_id, signature in enumerate(signatures):
            self._gates[signature.keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and all detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_ids = sorted(
            i for word in self._keywords.intersection(words) for i in self._gates[word]
        )
        if not rule_ids:
            return len(words), []
        normalized = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized, dtype=np.uint8) == ord(" ")
        )
        detections = []
        for rule_id in rule_ids:
            rule = self._signatures[rule_id]
            for match in self._patterns[rule_id].finditer(normalized):
                span = space_offsets.searchsorted(match.span()).tolist()
                detections.append(
                    Detection(*span, rule.label, rule.evidence, rule.priority)
                )
        return len(words), sorted(resolve_overlaps(detections))


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Return the detections with ``suppressed`` resolved. The input must be in rule order.

    A detection contained in a longer, more specific one is suppressed. Remaining overlaps are
    resolved in favour of the higher priority, then the earlier rule.
    """
    outermost_spans, max_end = set(), 0
    spans = {(detection.first_word, detection.end_word) for detection in detections}
    for first_word, end_word in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end_word > max_end:
            outermost_spans.add((first_word, end_word))
            max_end = end_word

    resolved = []
    is_covered = np.zeros(max_end, dtype=bool)
    for detection in sorted(detections, key=lambda detection: -detection.priority):
        span_mask = is_covered[detection.first_word : detection.end_word]
        keep = (
            detection.first_word,
            detection.end_word,
        ) in outermost_spans and not span_mask.any()
        span_mask |= keep
        resolved.append(detection._replace(suppressed=not keep))
    return resolved


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document's full ``text`` and add license columns, without a shuffle.

    ``n_words`` is the word count and ``detections`` lists all matches, including suppressed ones.
    ``licenses`` holds the sorted, distinct labels of unsuppressed matches, and ``license_score`` is
    their highest priority divided by 100. Null or empty text has no words or labels and scores 0.
    Existing columns with these names are overwritten. All rows are preserved, including duplicates,
    and empty input returns an empty DataFrame.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(Scanner(signatures))

    def scan(texts: list[bytes]) -> list[tuple]:
        return [scanner_bc.value.scan(text) for text in texts]

    result = apply_text_udf(docs.sparkSession, scan, _SCAN_TYPE, col("text"))
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return docs.withColumns(
        {name: result[name] for name in ("n_words", "detections")}
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(unsuppressed["label"])),
            "license_score": coalesce(
                array_max(unsuppressed["priority"]) / 100, lit(0.0)
            ),
        }
    )

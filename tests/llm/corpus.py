"""Small test corpora and brute-force helpers. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "ki", "to", "mu", "ra", "shi", "no", "e"],
    "bb": ["der", "ung", "sch", "ein", "lich", "ö", "ß", "pf"],
    "cc": ["при", "ост", "ва", "ник", "ло", "ще", "ду", "я"],
}


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


EDGE_CASE_DOCUMENTS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "aa", None),
    (4, "12 + 34 = 46 … 😀", "bb", "books"),
    (5, generate_text(5, 60), "aa", "web"),
    (5, generate_text(5, 60), "aa", "web"),
    (6, generate_text(5, 60), None, None),
    (None, generate_text(7, 60, "bb"), "bb", "books"),
    (-8, "ka\0ki", "aa", "web"),
    (9, generate_text(9, 120_000), "aa", "books"),
    (10, "k" * 30_000, "aa", "web"),
]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    internal_names = (
        "count",
        "lot",
        "label",
        "_lot",
        "_key",
        "__Place",
        "bucket",
        "node",
        "dotted.name",
    )
    return df.withColumns(dict.fromkeys((*internal_names, *names), lit("clash")))


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the smallest id in each index's connected component, checking all index pairs."""
    component_ids: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, ids[start])
        while stack:
            node = stack.pop()
            neighbors = [
                n
                for n in range(len(ids))
                if n not in component_ids and has_edge(node, n)
            ]
            component_ids.update(dict.fromkeys(neighbors, ids[start]))
            stack += neighbors
    return [component_ids[index] for index in range(len(ids))]

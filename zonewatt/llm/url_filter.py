"""URL-based page filtering: explicit site rules first, then a weighted term blocklist."""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from zonewatt.llm.tasks import decode_texts, apply_text_udf

_HITS_TYPE = (
    "struct<strict_terms: array<string>, soft_terms: array<string>, n_hits: int, "
    "soft_weight: double>"
)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """Terms that indicate an unwanted page.

    A single ``strict`` term blocks a URL. ``soft`` terms block it if at least ``min_soft_terms``
    distinct terms match and their weights sum to at least ``min_soft_weight``.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in [*self.soft, *sorted(self.strict)]:
            normalized = _normalize_text(term)
            automaton.add_word(normalized, (term, len(normalized)))
        automaton.make_automaton()
        return automaton

    def find(self, url: str) -> list[str]:
        """Return every whole-word term match in the URL, so "essex" does not match "sex".

        A token made up entirely of terms, such as "livesexcams", matches each of them.
        Matching ignores case, percent-encoding and the type of separator.
        """
        if not len(self._automaton):
            return []
        text = f" {_normalize_text(unquote(url))} "
        candidates, end_offsets = [], set()
        for last_index, (term, length) in self._automaton.iter(text):
            start = last_index + 1 - length
            end = last_index + 1
            if text[start - 1] == " " or start in end_offsets:
                candidates.append((start, end, term))
                end_offsets.add(end)
        terms, start_offsets = [], set()
        for start, end, term in reversed(candidates):
            if text[end] == " " or end in start_offsets:
                terms.append(term)
                start_offsets.add(start)
        return terms[::-1]

    def hits(self, url: str) -> dict:
        """Return the URL's matched terms, match count and total soft-term weight."""
        terms = self.find(url)
        soft_terms = sorted(set(terms) - self.strict)
        return {
            "strict_terms": sorted(self.strict.intersection(terms)),
            "soft_terms": soft_terms,
            "n_hits": len(terms),
            "soft_weight": float(sum(self.soft[term] for term in soft_terms)),
        }


def _normalize_text(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


# Terms associated with adult, gambling, piracy, pharma spam and advertising sites.
DEFAULT_TERM_BLOCKLIST = TermBlocklist(
    strict=frozenset("""
        porn porno pornography xxx hentai camgirl camgirls sexcam sexcams milf gangbang blowjob
        online-casino sportsbook warez keygen serialz buy-viagra buy-cialis payday-loans
        adserver clicktrack popunder
        """.split()),
    soft=dict.fromkeys(
        """
        sex sexy nude nudes naked erotic escort escorts fetish nsfw adult cams hookup
        casino poker roulette blackjack jackpot slots betting gambling
        torrent crack cracked nulled viagra cialis pills replica
        ads advert affiliate track tracker tracking
        """.split(),
        0.5,
    )
    | dict.fromkeys(
        "free cheap hot live girls dating bet bonus win prize click banner pixel promo".split(),
        0.25,
    ),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Give every row's ``url`` a ``verdict``, allow or block, without a shuffle.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty if the address is null or has no ``://``. The longest rule that fits decides,
    then the one with the longer host, then a blocking one. Where none fits, the vocabulary decides
    on the whole address, so a null or empty one is allowed.

    Adds ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, ``strict_terms``,
    ``soft_terms``, ``n_hits`` and ``soft_weight``, in place of columns of those names. Every row
    stays, repeated or not, and no pages give no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block")

    def match_terms(urls: list[bytes]) -> list[dict]:
        return [blocklist.hits(url) for url in decode_texts(urls)]

    url = coalesce(col("url"), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    hits = apply_text_udf(pages.sparkSession, match_terms, _HITS_TYPE, url)
    parsed = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
            **{name: hits[name] for name in StructType.fromDDL(_HITS_TYPE).names},
        }
    )
    is_blocklisted = (size("strict_terms") > 0) | (
        (size("soft_terms") >= blocklist.min_soft_terms)
        & (col("soft_weight") >= blocklist.min_soft_weight)
    )
    rule = _match_longest_rule(rules)
    blocklist_verdict = when(is_blocklisted, "block").otherwise("allow")
    return parsed.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    def get_precedence(rule: SiteRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: SiteRule) -> Column:
        host = rule.host.lower()
        matches_host = (col("host") == host) | col("host").endswith(f".{host}")
        return when(
            matches_host & col("path").startswith(rule.path),
            struct(
                lit(host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
            ),
        )

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=get_precedence, reverse=True)), no_match
    )

"""URL filtering by site rules, falling back to a weighted term blocklist when no rule matches."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.tables import sanitize_text

# Terms that are sufficient on their own to flag a site as pornography, drug spam or piracy.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sex cam",
    "sex video",
    "viagra",
    "cialis",
    "no prescription",
    "warez",
    "keygen",
)

# Terms that also have benign uses, weighted by how strongly they indicate an unwanted site.
SOFT_TERMS = {
    "adult": 0.6,
    "erotic": 0.8,
    "escort": 0.7,
    "fetish": 0.8,
    "nude": 0.7,
    "sex": 0.7,
    "webcam": 0.4,
    "dating": 0.4,
    "casino": 0.8,
    "poker": 0.6,
    "roulette": 0.7,
    "slots": 0.6,
    "jackpot": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "pills": 0.7,
    "pharmacy": 0.4,
    "steroids": 0.7,
    "payday": 0.7,
    "loans": 0.4,
    "replica": 0.6,
    "crack": 0.6,
    "serial": 0.4,
    "torrent": 0.6,
    "ads": 0.6,
    "click": 0.4,
    "popup": 0.5,
    "spam": 0.7,
    "track": 0.4,
    "bonus": 0.4,
    "buy": 0.3,
    "cheap": 0.4,
    "free": 0.3,
    "hot": 0.3,
    "win": 0.3,
}

# Captures a URL's host (group 1) and path (group 2).
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

SEPARATOR_PATTERN = re.compile(r"[\W_]+")
TERM_MATCH_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each ``url``, returning ``page_id, host, path, rule, verdict, strict_terms, soft_terms, soft_weight``.

    The longest matching rule sets the verdict to ``allow`` or ``block``, with ``block`` taking precedence on ties.
    If no rule matches, the blocklist applies. Its terms are matched against the full percent-decoded, lowercased URL
    and must not be adjacent to a letter: ``sex`` matches ``sex4u`` but not ``essex``. A space in a term matches any
    run of punctuation.

    Rows are classified independently without a shuffle, so duplicates and null ids pass through. A null URL is treated
    as empty, and a URL without ``://`` has an empty host and path. Other columns are ignored.
    """
    url = sanitize_text(F.col("url"))
    host = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)
    parsed_df = pages.select(
        "page_id",
        F.translate(
            host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        _match_terms(url, blocklist).alias("hits"),
    ).withColumn("best", _match_longest_rule(rules))
    has_min_soft_terms = F.size("hits.soft_terms") >= blocklist.min_soft_terms
    is_blocked = (F.size("hits.strict_terms") > 0) | has_min_soft_terms & (
        F.col("hits.soft_weight") >= blocklist.min_soft_weight
    )
    verdict = F.coalesce("best.verdict", F.when(is_blocked, "block").otherwise("allow"))
    return parsed_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict"), "hits.*"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        host = rule.host.lower()
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(rule.path)
        cases.append(
            F.when(is_match, F.struct(F.lit(host + rule.path), F.lit(rule.verdict)))
        )
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule: string, verdict: string>")


def _normalize_text(text: str) -> str:
    return SEPARATOR_PATTERN.sub(" ", unquote(text).lower()).strip()


def _match_terms(url: Column, blocklist: TermBlocklist) -> Column:
    """Find the distinct blocklist terms in each URL in a single pass with an Aho-Corasick automaton."""
    strict_terms = {_normalize_text(term) for term in blocklist.strict}
    soft_weights = {
        _normalize_text(term): weight for term, weight in blocklist.soft.items()
    }
    automaton = ahocorasick.Automaton()
    for term in strict_terms | soft_weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_terms(url: str) -> tuple[list[str], list[str], float]:
        text = f" {_normalize_text(url)} "
        matches = automaton.iter(text) if len(automaton) else ()
        matched_terms = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        soft_matches = sorted(matched_terms - strict_terms)
        return (
            sorted(matched_terms & strict_terms),
            soft_matches,
            round(sum(soft_weights[term] for term in soft_matches), 9),
        )

    @F.arrow_udf(TERM_MATCH_SCHEMA)
    def match_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms_type = pa.list_(pa.string())
        result_type = pa.struct(
            {
                "strict_terms": terms_type,
                "soft_terms": terms_type,
                "soft_weight": pa.float64(),
            }
        )
        return (
            pa.array(map(find_terms, urls.to_pylist()), result_type) for urls in batches
        )

    return match_terms_udf(url)

"""URL filtering by explicit host and path rules, falling back to a weighted term blocklist.

An Aho-Corasick automaton finds all blocklist terms in a URL in one pass, regardless of blocklist
size. Both steps are row-wise, so there is no shuffle and host skew adds no cost.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from playtally.llm import tasks

ALLOW, BLOCK = "allow", "block"

# A starter blocklist for adult, gambling, drug-selling and piracy sites. One strict term blocks a
# URL. Soft terms also have benign uses, so they only count in combination, by weight: 1.5 for a
# category-specific term, 1 for an ambiguous one, and 0.5 for a promotional one. A promotional term
# thus blocks with a specific term ("cheap-pills") but not an ambiguous one ("free-adult-classes").
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "bonus": 0.5,
    "bonuses": 0.5,
    "casino": 1.5,
    "casinos": 1.5,
    "cheap": 0.5,
    "crack": 1.0,
    "escort": 1.0,
    "free": 0.5,
    "gambling": 1.5,
    "jackpot": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "nudes": 1.5,
    "pills": 1.5,
    "poker": 1.5,
    "sex": 1.0,
    "slots": 1.0,
    "torrent": 1.0,
    "viagra": 1.5,
    "webcam": 1.0,
    "win": 0.5,
    "wins": 0.5,
}

_HITS_ARROW_TYPE = pa.struct(
    {"strict": pa.int32(), "soft": pa.int32(), "weight": pa.float64()}
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL on one strict term, or on distinct soft terms whose weights reach ``soft_limit``.

    Matching ignores case and percent-encoding. A term must have no adjacent letters, so "essex" and
    "alphabet" do not match. A single soft term never blocks, regardless of weight or frequency.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0

    def hits(self, url: str) -> tuple[int, int, float]:
        """Return a URL's distinct strict and soft term counts, and the total soft term weight."""
        text = f" {unquote(url).lower()} "
        matches = {
            term: weight
            for end_index, (term, weight) in (
                self._automaton.iter(text) if self._automaton else ()
            )
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }
        soft_weights = [weight for weight in matches.values() if weight is not None]
        return (
            len(matches) - len(soft_weights),
            len(soft_weights),
            float(sum(soft_weights)),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in [*self.soft.items(), *dict.fromkeys(self.strict).items()]:
            term = term.strip().lower()
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each row's ``url`` with a ``verdict`` of allow or block.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` if any, the ``verdict``, and the
    blocklist's ``strict_hits``, ``soft_hits`` and ``soft_weight``. The host is parsed after the
    first ``://``, with ASCII letters lowercased. A null URL or one without ``://`` has an empty
    host and path, and matches no rule. The longest matching rule applies, with ties going to block
    rules. Rows are classified independently on the full URL, even with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    count_hits = tasks.make_text_udf(
        lambda urls: pa.array(map(blocklist.hits, urls), _HITS_ARROW_TYPE),
        "struct<strict: int, soft: int, weight: double>",
    )
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, url_pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = pages.select(
        "page_id",
        host.alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
        count_hits(url).alias("hits"),
    ).withColumn("ruling", _match_longest_rule(rules))
    meets_soft_limit = (col("hits.soft") > 1) & (
        col("hits.weight") >= blocklist.soft_limit
    )
    term_verdict = when((col("hits.strict") > 0) | meets_soft_limit, BLOCK).otherwise(
        ALLOW
    )
    return parsed_df.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", term_verdict).alias("verdict"),
        col("hits.strict").alias("strict_hits"),
        col("hits.soft").alias("soft_hits"),
        col("hits.weight").alias("soft_weight"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    host = concat(lit("."), "host")
    path = col("path")
    match_exprs = [
        when(
            host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )

"""Test URL rules and the weighted term blocklist on synthetic URLs."""

import re
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.queries import URL_RULES
from playtally.llm.url_filter import Rule, TermBlocklist, classify_urls
from tests.llm.samples import make_df

PAGE_SCHEMA = "page_id long, url string"
CASES = [
    (
        "https://M.Example.NET/en/porn?x#y",
        "m.example.net",
        "/en/porn",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://a.internet/", "a.internet", "/", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://É.org?to=http://b.net/", "É.org", "", None, "allow"),
    ("ftp://org/fr/\nx", "org", "/fr/\nx", "org/fr/", "allow"),
    ("http://a.test/%70ORN", "a.test", "/%70ORN", None, "block"),
    ("http://essex.test/alphabet", "essex.test", "/alphabet", None, "allow"),
    (
        "http://casino.test/casino/casino",
        "casino.test",
        "/casino/casino",
        None,
        "allow",
    ),
    ("http://casino.test/?bonus=1", "casino.test", "/", None, "block"),
    ("http://a.test/free-cheap", "a.test", "/free-cheap", None, "allow"),
    ("http://a.test/?" + "a" * 100_000 + "-warez", "a.test", "/", None, "block"),
    ("example.net/xxx", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_term_blocklist(spark):
    pages = make_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(CASES)], PAGE_SCHEMA
    )
    actual = classify_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        c[1:] for c in CASES
    ]


def test_term_blocklist_blocks_spam_hosts_and_allows_clean_hosts(spark):
    spam = [
        "www.cheap-pills",
        "m.casino-win",
        "free-bets",
        "poker-bonuses",
        "free-gambling",
    ]
    clean = ["free-adult-classes", "win-free-tickets", "sleeping-pills", "cheap-webcam"]
    clean += ["free-parking-slots", "darwin-casino", "free-alphabets"]
    urls = [f"https://{host}.example.com/en/1" for host in spam + clean]
    actual = classify_urls(
        make_df(spark, list(enumerate(urls)), PAGE_SCHEMA), URL_RULES
    ).orderBy("page_id")
    expected = [(None, "block")] * len(spam) + [(None, "allow")] * len(clean)
    assert [(row.rule, row.verdict) for row in actual.collect()] == expected


def test_block_rule_wins_ties_and_every_row_is_classified(spark):
    pages = make_df(
        spark,
        [(1, "http://a.test/"), (1, "http://a.test/"), (None, "x://test/")],
        PAGE_SCHEMA,
    )
    actual = classify_urls(
        pages, [Rule("allow", "test"), Rule("block", "test")], TermBlocklist((), {})
    )
    assert [row.verdict for row in actual.collect()] == ["block"] * 3


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA)).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "B", "ab", "-", "1", "%61", "é"]), max_size=12).map(
        "".join
    )
)
def test_automaton_matches_per_term_regex_search(url):
    strict_terms = ["ab", "b-a"]
    soft_terms = {"a": 0.5, "ba": 1.0, "a-b": 2.0}

    def contains_term(term: str) -> bool:
        return bool(
            re.search(rf"(?<![^\W\d_]){term}(?![^\W\d_])", unquote(url).lower())
        )

    weights = [weight for term, weight in soft_terms.items() if contains_term(term)]
    expected = sum(map(contains_term, strict_terms)), len(weights), sum(weights)
    assert TermBlocklist(strict_terms, soft_terms).hits(url) == expected

"""Block and allow rules for URLs, found through their rarest word."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A pattern over host and path. ``tokens`` are whole words that every match contains."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule written ``host/path``: that host and its subdomains, paths that start so."""
    host, slash, path = name.partition("/")
    tokens = TOKEN.findall(host.lower()) + TOKEN.findall(path.lower()[:path.rfind("/") + 1])
    return UrlRule(name, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(tokens))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts that have ``word`` between dots or hyphens."""
    return UrlRule(word, verdict, rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|\Z)", (word,))


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
#: Words in host names of spam, betting and adult sites.
SPAM_RULES = tuple(map(word_rule, (
    "pills", "viagra", "casino", "bets", "spam", "ads", "adult", "porn", "xxx", "escort", "payday", "replica")))


def url_host(url: Column) -> Column:
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, address: Column, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How often each word of the rules occurs in all addresses; as many rows as the rules have words."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.explode(F.regexp_extract_all(F.lower(address), F.lit("[a-z0-9]+"), F.lit(0)))
    found = addresses.select(tokens.alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    return {t: 0 for t in wanted} | {r["token"]: r["count"] for r in found.collect()}


class RuleIndex:
    """Rules by their rarest word; rules without one are always tried."""

    def __init__(self, rules: Sequence[UrlRule], counts: Mapping[str, int]) -> None:
        self.by_token: dict[str, list[tuple[UrlRule, re.Pattern[str]]]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[rarest].append((rule, re.compile(rule.pattern)))

    def match(self, address: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones the first by name."""
        found = [rule for token in {"", *TOKEN.findall(address.lower())} for rule, pattern in
                 self.by_token.get(token, ()) if pattern.match(address)]
        return min(found, key=lambda r: (-len(r.name), r.name), default=None)


def judge_urls(pages: DataFrame, *, url: str = "url", rules: Sequence[UrlRule] = SITE_RULES,
               fallback: Sequence[UrlRule] = SPAM_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every page.

    The longest of ``rules`` that fits decides and is named in ``rule``; where none fits, the
    longest of ``fallback`` decides and is named in ``pattern``; other pages are allowed. A
    URL that is NULL or has no ``://`` has an empty host and path. The rule lists are held
    by every task, so they must fit in memory; the pages don't pass a shuffle.
    """
    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    address = F.concat("host", "path")
    counts = token_counts(named, address, [*rules, *fallback])
    first, second = RuleIndex(rules, counts), RuleIndex(fallback, counts)

    @F.arrow_udf("struct<rule: string, pattern: string, verdict: string>")
    def judge(addresses: pa.Array) -> pa.Array:
        rows = []
        for a in addresses.to_pylist():
            rule = first.match(a)
            other = None if rule else second.match(a)
            rows.append((rule and rule.name, other and other.name, (rule or other or ALLOWED).verdict))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)] if rows
                                          else [pa.array([], pa.string())] * 3, ["rule", "pattern", "verdict"])

    return (named.withColumn("_judged", judge(address))
            .withColumns({c: F.col(f"_judged.{c}") for c in ("rule", "pattern", "verdict")}).drop("_judged"))


ALLOWED = UrlRule("", "allow", "", ())

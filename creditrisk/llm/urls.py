"""URL filters: many pattern rules, of which each URL runs only a few.

A rule names whole words that every URL it fits contains. Each rule is filed under the one of
them that is rarest among the URLs to judge. A URL looks up its own words in that index, and
only the rules found there run their regular expressions. The index is a hash table held in
an array, so a lookup costs the same for ten rules and for a hundred thousand, and judging
needs neither join nor shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.sources.tables import read_table

URL_WORD = "[A-Za-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``pattern`` is searched in host and path; every match lies in a URL that has all ``words``."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool


def site_rule(verdict: str, site: str) -> UrlRule:
    """Fits a host, its subdomains, and paths that start as ``site`` has it, like ``example.com/en/``."""
    whole = re.findall(rf"(?<![A-Za-z0-9]){URL_WORD}(?=[^A-Za-z0-9])", site)
    if not whole:
        raise ValueError(f"no whole word in {site!r} to look it up by")
    return UrlRule(site, verdict, r"^(?:[^/]*\.)?" + re.escape(site), tuple(whole), True)


def word_rule(verdict: str, word: str) -> UrlRule:
    """Fits hosts that have ``word`` between dots or hyphens."""
    return UrlRule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), False)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Words in host names of sites that hold no text worth training on, by kind.
BLOCKED_HOST_WORDS = (
    # adult
    "adult", "camgirls", "erotic", "escort", "escorts", "hentai", "milf", "nudes", "porn", "porno", "sexcam", "xxx",
    # gambling
    "baccarat", "bet", "bets", "betting", "blackjack", "bookmaker", "casino", "casinos", "poker", "roulette", "sportsbook",
    # pills
    "cialis", "levitra", "phentermine", "pills", "tramadol", "viagra",
    # pirated files
    "keygen", "nulled", "torrent", "torrents", "warez",
    # loan sharks and link farms
    "backlinks", "linkfarm", "payday", "spam",
)
RULES = SITE_RULES + tuple(word_rule("block", w) for w in BLOCKED_HOST_WORDS)

_ENTRY = "struct<word:string,name:string,verdict:string,pattern:string,site:boolean>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for texts without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _words(site: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(site, F.lit(f"({URL_WORD})")))


def rule_index(rules: Sequence[UrlRule], counts: dict[str, int]) -> Column:
    """An array of slots; a word's rules are in the slot of its checksum."""
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w))
        slots[zlib.crc32(word.encode()) % len(slots)].append({"word": word, "name": rule.name, "verdict": rule.verdict, "pattern": rule.pattern, "site": rule.site})
    return F.from_json(F.lit(json.dumps(slots)), f"array<array<{_ENTRY}>>")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and the ``matched`` rule for every row.

    Of the site rules that fit, the one with the longest name decides. Where none fits, any
    other rule that fits blocks or allows, and without one the URL is allowed; ``rule`` is
    then null. Repeated rows are judged alike, each on its own.
    """
    host, path = host_and_path(F.col(url))
    sites = pages.select(key, host.alias("host"), path.alias("path"))
    site = F.concat("host", "path")
    wanted = sorted({w for r in rules for w in r.words})
    seen = sites.select(F.explode(_words(site)).alias("word")).where(F.col("word").isin(wanted)).groupBy("word").count()
    slots = 2 * len(rules) + 1
    index = rule_index(rules, {r["word"]: r["count"] for r in seen.collect()})

    def filed(word: Column) -> Column:
        slot = F.get(index, (F.crc32(word.cast("binary")) % slots).cast("int"))
        return F.filter(slot, lambda r: (r["word"] == word) & F.rlike(site, r["pattern"]))

    fitting = F.flatten(F.transform(_words(site), filed))
    ranked = F.transform(fitting, lambda r: F.struct(r["site"].alias("site"), F.char_length(r["name"]).alias("length"), r["name"].alias("name"), r["verdict"].alias("verdict")))
    judged = sites.withColumn("best", F.array_max(ranked))
    return judged.select(
        key, "host", "path",
        F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.col("best.name").alias("matched"),
    )


def page_url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return judge_urls(read_table(spark, table_dir, "pages"))

"""URL filtering by host and path rules and a weighted vocabulary.

Rules are ordinary column expressions. URLs that no rule decides are searched for
vocabulary terms with an Aho-Corasick automaton, in one pass over the URL however
many terms there are. A term counts only as a whole word: no letter or digit may
touch it. One strict term rejects a URL, soft terms only together.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT = ("adult", "casino", "escort", "hentai", "porn", "sex", "spam", "viagra", "xxx")
#: Terms that reject a URL only if several different ones occur.
SOFT = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "dating", "deal", "deals", "download", "farm", "free", "hot",
    "loan", "loans", "lottery", "pill", "pills", "poker", "promo", "track", "tracker", "win", "winner",
)


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Host in ASCII lower case; empty for null or a text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.lit(value(r))).otherwise(out)
    return out


def vocabulary_hits(url: Column, strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT) -> Column:
    """Struct of the numbers of different ``strict`` and ``soft`` terms in a URL."""
    weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, 0)

    @F.pandas_udf("strict int, soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        terms = ahocorasick.Automaton()
        for term, kind in weights.items():
            terms.add_word(term, (term, kind))
        terms.make_automaton()
        rows = []
        for url in urls:
            text = f" {url.lower()} " if url else ""
            found = {
                what
                for end, what in (terms.iter(text) if weights else ())
                if not text[end + 1].isalnum() and not text[end - len(what[0])].isalnum()
            }
            rows.append((sum(kind == 0 for _, kind in found), sum(kind == 1 for _, kind in found)))
        return pd.DataFrame(rows, columns=["strict", "soft"])

    return hits(url)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT,
    soft: Iterable[str] = SOFT,
    soft_limit: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, strict_terms, soft_terms``.

    The longest fitting rule decides (``rule`` holds its host and path). Without
    one, a URL is blocked if it has a strict term or ``soft_limit`` different soft
    terms. A null URL has empty parts, no terms and is allowed. Repeated rows each
    get a row.
    """
    rules = list(rules)
    parts = pages.select(
        F.col(id_col).alias("page_id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        vocabulary_hits(F.col(url_col), strict, soft).alias("hits"),
    )
    host, path = F.col("host"), F.col("path")
    rejected = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit)
    return parts.select(
        "page_id",
        "host",
        "path",
        matching_rule(host, path, rules, lambda r: r.host + r.path).alias("rule"),
        F.coalesce(
            matching_rule(host, path, rules, lambda r: r.verdict),
            F.when(rejected, "block").otherwise("allow"),
        ).alias("verdict"),
        F.col("hits.strict").alias("strict_terms"),
        F.col("hits.soft").alias("soft_terms"),
    )

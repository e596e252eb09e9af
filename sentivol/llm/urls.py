"""Filter of web addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.sources.tables import table_path

#: One of these terms is enough to reject an address.
STRICT_TERMS = ("casino", "escort", "escorts", "hentai", "porn", "porno", "pornstar", "viagra", "warez", "xxx")
#: Of these, several different ones are.
SOFT_TERMS = ("adult", "bet", "bets", "betting", "bonus", "cams", "cheap", "crack", "dating", "farm", "free", "gambling",
              "hot", "jackpot", "loan", "loans", "nude", "pills", "poker", "sex", "sexy", "slots", "spam", "torrent", "win")
SOFT_HITS = 2

#: (host, start of the path, verdict): rules that come before the vocabulary.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    if len(found):
        found.make_automaton()
    return found


def term_hits(url: str | None, terms: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
    """Distinct strict and soft terms in ``url`` that aren't part of a longer word."""
    hits = (set(), set())
    url = (url or "").lower()
    if len(terms):
        for last, (term, strict) in terms.iter(url):
            before, after = last - len(term), last + 1
            if not (before >= 0 and url[before].isalpha()) and not (after < len(url) and url[after].isalpha()):
                hits[0 if strict else 1].add(term)
    return sorted(hits[0]), sorted(hits[1])


def vocabulary_hits(strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS):
    """Function of a column of addresses: the strict and soft terms in each (null: none)."""
    @F.arrow_udf("strict array<string>, soft array<string>")
    def hits(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = automaton(strict, soft)
        for batch in urls:
            found = [term_hits(url, terms) for url in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.list_(pa.string())) for k in (0, 1)],
                                             ["strict", "soft"])
    return hits


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, *, rules=RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """Whether each page's ``url`` may be used, and why.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The longest fitting rule decides; where none fits, one strict
    term or ``soft_hits`` different soft terms block an address.  An address
    that is null or has no ``://`` has an empty host and path, which no rule fits.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``
    (``allow`` or ``block``) and the ``strict`` and ``soft`` terms found.
    """
    runtime.ship_package(pages.sparkSession)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          vocabulary_hits(strict, soft)("url").alias("hits"))
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    first = lambda value: F.coalesce(*(F.when(fits(r[0], r[1]), F.lit(value(r))) for r in ordered), F.lit(None).cast("string"))
    by_terms = F.when((F.size("hits.strict") > 0) | (F.size("hits.soft") >= soft_hits), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", first(lambda r: r[0] + r[1]).alias("rule"),
                         F.coalesce(first(lambda r: r[2]), by_terms).alias("verdict"), "hits.strict", "hits.soft")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the address of every landed page."""
    return judge_urls(spark.read.parquet(table_path(source_dir, "pages")))

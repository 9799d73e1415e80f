"""Allowing and blocking web pages by their URL.

Rules on host and path decide first.  For the other pages a long list of
blocked URLs is looked up in two steps: a blocked Bloom filter (each URL sets
a few bits of one word) lets only possible hits through, and an exact join of
the canonical URLs removes its false positives.  All of it is built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import rest_of

#: Bits that a URL sets in its 64-bit word, and listed URLs per word.
BITS, PER_WORD = 4, 5
ADDED = ["host", "path", "rule", "verdict"]
#: Query parameters that only say where a visitor came from.
TRACKING = r"^(utm_\w+|ref|gclid|fbclid)(=|$)"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower-case ASCII; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """Behind a ``?``, the parameters that tell pages apart, in a fixed order; else empty."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.coalesce(F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a last slash and query without tracking: variants of one page become equal."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""), query_of(url))


def _word_and_bits(canonical: Column, words: int) -> tuple[Column, Column]:
    hashed = F.xxhash64(canonical)
    again = F.xxhash64(canonical, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(again, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(hashed, F.lit(words)), bits


def _matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    result = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        result = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page, replacing columns of these names.

    ``rules`` are (verdict, host, path): a rule fits its host and all
    subdomains where the path starts with its own, and the longest one wins.
    Pages without a rule are blocked if their canonical URL is that of a row
    of ``listed`` (column ``url``), else allowed.  A null URL or one without
    ``://`` has an empty host and path and is allowed.
    """
    entries = listed.select(canonical_url(F.col("url")).alias("_listed")).where("_listed != ''").distinct()
    words = max(1, entries.count() // PER_WORD)
    word, bits = _word_and_bits(F.col("_listed"), words)
    bloom = entries.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_set"))

    url = F.col(f"`{url_col}`")
    judged = pages.select(
        url.alias("_url"), host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("_canonical"), rest_of(pages, [url_col], ADDED).alias("_rest")
    ).withColumn("_rule", _matching_rule(F.col("host"), F.col("path"), rules))
    word, bits = _word_and_bits(F.col("_canonical"), words)
    asked = judged.where("_rule IS NULL AND _canonical != ''").select("_canonical").distinct().select("_canonical", word.alias("_word"), bits.alias("_bits"))
    possible = asked.join(bloom, "_word").where(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"))
    hits = possible.join(entries.hint("shuffle_hash"), F.col("_canonical") == F.col("_listed")).select("_canonical", F.lit(True).alias("_hit"))
    answered = judged.join(hits, "_canonical", "left")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_hit") & F.col("_rule").isNull(), "block"), F.lit("allow"))
    kept = [c for c in pages.columns if c.lower() not in ADDED]
    return answered.select(
        *[(F.col("_url") if c.lower() == url_col.lower() else F.col(f"_rest.`{c}`")).alias(c) for c in kept],
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        verdict.alias("verdict"),
    )

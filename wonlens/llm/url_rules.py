"""URL rules: allow or block pages by the longest listed host and path that fits, with a Bloom filter before the exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"
#: The filter's size: 64-bit blocks, at most 8 MB in all. A fuller filter lets more URLs reach the exact join, which settles them.
MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6 * BITS_PER_KEY).bitwiseAND(blocks - 1)


def _mask(key: Column) -> Column:
    """The bits of a key in its block, each placed by six bits of the key's hash."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def blocked_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row holding the filter of all ``rule`` keys as an array of 64-bit blocks."""
    words = rules.groupBy(_block(F.col("rule"), blocks).alias("id")).agg(F.bit_or(_mask(F.col("rule"))).alias("word"))
    every = rules.sparkSession.range(blocks).join(words, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "word")))["word"].alias("words"))


def _candidates(path_lengths: list[int]) -> Column:
    """Every rule that could fit: each parent domain followed by each beginning of the path that is as long as some listed path."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length("path"))
    starts = F.transform(lengths, lambda n: F.substring("path", F.lit(1), n))
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest fitting rule decides; of two equal ones, ``block``. Where
    none fits, the rule is null and the verdict is ``default``. A null URL or one
    without ``://`` has an empty host and path. Repeated rows each get a row.

    Only distinct URLs are looked up, and only candidates that pass the filter
    reach the join with the rules. A very common domain is counted once for
    each of its URLs.
    """
    rules = rules.select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), F.length("path").alias("path_length"), "verdict").where("rule IS NOT NULL")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())  # no more than the longest URL has characters
    if not lengths:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    blocks = min(MAX_BLOCKS, 1 << max(6, (rules.count() // 4).bit_length()))
    candidates = urls.select("host", "path").distinct().select("host", "path", F.explode(F.array_distinct(_candidates(lengths))).alias("rule"))
    words = blocked_filter(rules, blocks).scalar()
    block = F.element_at(words, (_block(F.col("rule"), blocks) + 1).cast("int"))
    possible = candidates.where(block.bitwiseAND(_mask(F.col("rule"))) == _mask(F.col("rule")))
    fitting = possible.join(rules, "rule")
    longest = F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    decided = fitting.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.verdict")
    return urls.join(decided, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

"""Exact URL lists as a cascade of Bloom filters.

A list of keys is tested against every page without a join. The first filter holds the listed keys.
Some keys of the corpus pass it by chance; the second filter holds just those, the third the listed
keys that pass the second by chance, and so on until nothing passes by chance. Over all keys of the
corpus the cascade then answers exactly, in about as many bits as the list has keys times the
logarithm of how many corpus keys there are for each.

The bits of a key lie in one 64-bit word of a filter, so a test reads one word. Filters are built
with aggregates and read with bit functions, so all of it runs as built-in expressions. Spark sends
the bits to the tasks as the value of a subquery. Lists of more than ``MAX_KEYS`` keys are dealt into
parts by hash and tested one part after the other.

Defined results: a null URL, or one without ``://``, has an empty host and path and fits no rule.
Repeated pages and null ids need no special care. An empty list holds no key, and null is in no list.
Input columns named ``host``, ``path``, ``rule`` or ``verdict`` are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.source_mixing import word_count
from cohortlens.sources.tables import materialize

#: Chance of passing the later filters, and bits set for a key at most (six bits of a hash choose each).
LATER_CHANCE, MAX_HASHES = 0.125, 10
#: Listed keys that are tested at once; their filters take a few megabytes.
MAX_KEYS = 2_000_000
#: Symbols for each word from which on a page is junk.
JUNK_SYMBOLS = 0.1


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BloomFilter:
    """A filter over string keys, its bits held by a column expression."""

    def __init__(self, keys: DataFrame, n: int, chance: float, seed: int, inline: bool = False):
        """``keys`` has a column ``key`` with about ``n`` rows; ``chance`` is about that of a false hit.

        With ``inline`` the bits become a literal of the plan, which lambda functions can read too.
        """
        self.hashes = min(MAX_HASHES, max(1, round(-math.log2(chance))))
        self.words = max(1, math.ceil(2 * n * self.hashes / math.log(2) / 64))
        self.seed = seed
        used = keys.select(self._word(F.col("key")).alias("word"), self._mask(F.col("key")).alias("bits"))
        unused = keys.sparkSession.range(self.words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = used.unionAll(unused).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        packed = materialize(words.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")))
        self.bits = F.split(F.lit(",".join(map(str, packed.first()["bits"]))), ",").cast("array<bigint>") if inline else packed.scalar()

    def _word(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed)), F.lit(self.words))

    def _mask(self, key: Column) -> Column:
        other = F.xxhash64(key, F.lit(~self.seed))
        mask = F.lit(0).cast("long")
        for i in range(self.hashes):
            at = F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
        return mask

    def may_hold(self, key: Column) -> Column:
        mask = self._mask(key)
        return F.get(self.bits, self._word(key).cast("int")).bitwiseAND(mask) == mask


class FilterCascade:
    """Exact membership in a list, for every key of a given set."""

    def __init__(self, listed: DataFrame, universe: DataFrame, inline: bool = False):
        """Both have a string column ``key``. ``universe`` holds every key that will be asked for.

        Runs a few Spark jobs for each filter. ``inline`` is for short lists, see :class:`BloomFilter`.
        """
        inside = materialize(listed.select("key").where("key is not null").distinct())
        outside = materialize(universe.select("key").distinct().join(inside, "key", "left_anti"))
        self.filters: list[BloomFilter] = []
        n, others = inside.count(), outside.count()
        chance = min(LATER_CHANCE, max(n / max(others, 1), 2.0**-MAX_HASHES))
        while n:
            level = BloomFilter(inside, n, chance, len(self.filters), inline)
            self.filters.append(level)
            inside, outside = materialize(outside.where(level.may_hold(F.col("key")))), inside
            n, chance = inside.count(), LATER_CHANCE

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is in the list."""
        out = F.lit(len(self.filters) % 2 == 1)
        for number, level in reversed(list(enumerate(self.filters))):
            out = F.when(level.may_hold(key), out).otherwise(F.lit(number % 2 == 1))
        return out


def mark_listed(rows: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether ``key`` is in ``listed`` (a column ``key``)."""
    listed = materialize(listed.select("key").distinct())
    universe = materialize(rows.select(key.alias("key")).distinct())
    parts = max(1, math.ceil(listed.count() / MAX_KEYS))
    part_of = lambda k: F.pmod(F.xxhash64(k, F.lit("part")), F.lit(parts))
    rows = rows.withColumn(name, F.lit(False))
    for part in range(parts):
        inside = part_of(F.col("key")) == part
        cascade = FilterCascade(listed.where(inside), universe.where(inside))
        rows = rows.withColumn(name, F.when(part_of(key) == part, cascade.holds(key)).otherwise(F.col(name)))
        if parts > 1:  # no task holds the filters of two parts
            rows = materialize(rows)
    return rows


def rule_keys(host: Column, path: Column, labels: int, path_lengths: Sequence[int]) -> Column:
    """Every rule that could fit a URL: the host or a parent domain, then a start of ``path``.

    ``labels`` is the most labels that a rule's domain has, ``path_lengths`` are those of the rules.
    """
    domains = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in range(1, labels + 1)]))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def judge_urls(
    pages: DataFrame, block: Sequence[str], allow: Sequence[str], blocked_hosts: DataFrame, blocked_addresses: DataFrame | None = None, url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    Rules are written as a host and the start of a path, such as ``example.com/de/``, and fit the
    host and its subdomains. The longest rule that fits decides; where none does, a page is blocked
    if its host is in ``blocked_hosts`` or its host and path are in ``blocked_addresses`` (each has
    a column ``key``). Runs Spark jobs to build the filters.
    """
    spark = pages.sparkSession
    asked = pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    rules = [*block, *allow]
    if rules:
        labels, lengths = max(r[: r.index("/")].count(".") + 1 for r in rules), sorted({len(r) - r.index("/") for r in rules})
        asked = asked.withColumn("_rules", rule_keys(F.col("host"), F.col("path"), labels, lengths))
    else:
        asked = asked.withColumn("_rules", F.array().cast("array<string>"))
    # The distinct sites and directories of the corpus are few against its pages.
    universe = materialize(asked.select(F.explode("_rules").alias("key")).distinct())
    rows = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    blocking, allowing = (FilterCascade(rows(keys), universe, inline=True) for keys in (block, allow))

    def longest(cascade: FilterCascade) -> Column:
        fits = F.filter("_rules", cascade.holds)
        return F.array_max(F.transform(fits, lambda r: F.struct(F.length(r).alias("n"), r.alias("rule"))))

    judged = mark_listed(asked, F.col("host"), blocked_hosts, "_listed_host")
    listed = F.col("_listed_host")
    if blocked_addresses is not None:
        judged = mark_listed(judged, F.concat("host", "path"), blocked_addresses, "_listed_address")
        listed = listed | F.col("_listed_address")
    judged = judged.withColumn("_block", longest(blocking)).withColumn("_allow", longest(allowing))
    blocks = F.coalesce(F.col("_block.n") > F.coalesce("_allow.n", F.lit(-1)), F.lit(False))
    rule = F.when(blocks, F.col("_block.rule")).otherwise(F.col("_allow.rule"))
    verdict = F.when(blocks | (rule.isNull() & listed), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("rule", rule).withColumn("verdict", verdict).drop("_rules", "_block", "_allow", "_listed_host", "_listed_address")


def hosts_named(pages: DataFrame, words: Sequence[str], url_col: str = "url") -> DataFrame:
    """The hosts (column ``key``) with one of ``words`` as a part of their name, between ``.`` and ``-``."""
    hosts = pages.select(url_host(F.col(url_col)).alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*[F.lit(w) for w in words])))


def page_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments, tags and character references."""
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def junk_addresses(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The addresses (host and path, column ``key``) that a crawl found to hold junk at least once.

    Junk is text with a symbol such as ``#`` or ``$`` for every ten words or fewer. An address counts
    under all its schemes, queries and fragments. Null pages and URLs without a host are no junk.
    """
    text = page_text(F.col(html_col))
    found = pages.where(F.regexp_count(text, F.lit("[#*$%&|<>]")) > JUNK_SYMBOLS * word_count(text))
    return found.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")).where("host != ''").select(F.concat("host", "path").alias("key")).distinct()

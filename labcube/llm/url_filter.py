"""Keeps or blocks web pages by their address.

Hand-written rules judge the addresses that they fit.  What they say also serves as labels: FP-growth mines
combinations of address words that nearly always go with one verdict, and these association rules judge all
other addresses.  An inverted index finds them: each combination is looked up by its rarest word only.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import fresh_name, numbered, read_table, saved


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with the rule's; the longest rule that fits wins."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
# The verdict on an address that no rule of either kind fits.
DEFAULT = "allow"
# A combination counts from this share of the labelled addresses and this number of them, if its verdict holds for this share of them.
MIN_SUPPORT, MIN_COUNT, MIN_CONFIDENCE = 0.005, 20, 0.9
# Labelled addresses that are mined, and words of each, host first: without a limit to them, a long address
# that repeats would bring all subsets of its words.  All addresses are judged by all of their words.
FIT_ROWS, FIT_WORDS = 200_000, 12
# Association rules that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both empty where it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``text, verdict``; null if none does."""
    by_length = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r))
    fits = [
        F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
               F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")))
        for r in by_length]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<text: string, verdict: string>")


def address_words(host: Column, path: Column) -> Column:
    """Distinct words of an address, each marked as part of the host or the path; the host's end comes first."""
    marked = lambda text, mark: F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(F.reverse(marked(host, "host ")), marked(path, "path ")))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_count: int = MIN_COUNT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules ``words, verdict, confidence, support`` from ``url, words, verdict``.

    An address that repeats is mined once.  Beyond ``FIT_ROWS`` addresses, a share of them is mined, chosen by hash.
    """
    distinct = labelled.dropDuplicates(["url"])
    schema = "words array<string>, verdict string, confidence double, support double"
    total = distinct.count()
    if not total:
        return labelled.sparkSession.createDataFrame([], schema)
    chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, FIT_ROWS / total))
    items = F.concat(F.slice("words", 1, FIT_WORDS), F.array(F.concat(F.lit("is "), "verdict")))
    baskets = saved(distinct.where(chosen).select(items.alias("items")), "address-baskets")
    support = max(min_support, min_count / max(1, baskets.count()))
    if support > 1:
        return labelled.sparkSession.createDataFrame([], schema)
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    return saved(found.where(F.startswith(F.col("consequent")[0], F.lit("is ")) & (F.col("lift") > 1)).select(
        F.sort_array("antecedent").alias("words"), F.substring(F.col("consequent")[0], 4, 1000).alias("verdict"), "confidence", "support"), "address-rules")


def index(rules: DataFrame) -> DataFrame:
    """The rules with ``word``, the one of their words that fewest rules have."""
    rarity = rules.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = rules.select("words", F.explode("words").alias("word")).join(rarity, "word").groupBy("words").agg(F.min_by("word", F.struct("n", "word")).alias("word"))
    return rules.join(rarest, "words")


def judge(pages: DataFrame, url: str = "url", key: str = "page_id", rules: tuple[Rule, ...] = RULES, default: str = DEFAULT,
          **mining) -> DataFrame:
    """``key, host, path, rule, verdict`` for each row of ``pages``.

    ``rule`` is the hand-written rule that fits, else null; the verdict is then that of the association rule with the
    highest confidence, then support, else ``default``.  A null address, or one without ``://``, has an empty host and
    path.  Repeated rows are judged alike.
    """
    row = fresh_name(pages, "row")
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = saved(numbered(pages, row).select(
        F.col(row).alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), host.alias("host"), path.alias("path")), "addresses")
    rows = rows.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("words", address_words(F.col("host"), F.col("path")))
    found = mine(rows.where("fits is not null").select("url", "words", F.col("fits.verdict").alias("verdict")), **mining)
    known = index(found).select("word", F.col("words").alias("needed"), F.struct("confidence", "support", "verdict").alias("by"))
    if found.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    open_words = F.when(F.col("fits").isNull(), F.col("words"))
    looked_up = rows.select("row", "key", "host", "path", "fits", "words", F.explode_outer(open_words).alias("word")).join(known, "word", "left")
    by = F.when(F.size(F.array_except("needed", "words")) == 0, F.col("by"))
    judged = looked_up.groupBy("row", "key", "host", "path", "fits").agg(F.max(by).alias("by"))
    return judged.select(F.col("key").alias(key), "host", "path", F.col("fits.text").alias("rule"),
                         F.coalesce("fits.verdict", "by.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"))

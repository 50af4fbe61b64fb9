"""Secrets in texts: credentials that stand on their own, and credentials pieced together.

Three kinds are reported wherever they stand: assignments to a telling name
(``assign``), access key identifiers (``access``) and long hexadecimal strings
(``hex``).  A long random-looking string without a telling name (``key``) is only a
weak candidate, since identifiers of harmless things look the same.  It is
reported when the other parts of a credential stand with at most ``SCOPE`` characters
between: an access key identifier, or both an account name and an endpoint.

Candidates and parts are linked by an interval join: parts are dealt to
buckets of ``SCOPE`` characters and the two beside them, so a candidate meets
only what can be in its scope.  All positions count code points, with
exclusive ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import fresh_name, let, read_table, saved

# Pattern, and the shortest match that counts; for assign that of the value alone.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key")

WEAK_KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[^A-Z\s]*[A-Z])(?=[^a-z\s]*[a-z])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_=-])"
ACCOUNT = r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}"""
SCOPE = 300

MASK = "[secret]"


def spans(text: Column, pattern: str, kind: str, value: tuple[int, int] | None = None) -> Column:
    """``array<struct<start, end, kind>>`` of the leftmost non-overlapping matches of a pattern.

    value: group number and least length of that group; shorter ones are dropped.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value[0])), F.length) if value else F.lit(None)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), *([lengths.alias("value")] if value else []))
    rank = F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        fits = part["match"].isNotNull() & (part["value"] >= value[1] if value else F.lit(True))
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(fits, F.concat(found["out"], F.array(span))).otherwise(found["out"]).alias("out"))

    all_spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda x: x["out"])
    return F.when(F.regexp_like(text, F.lit(pattern)), all_spans).otherwise(none)


def text_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def linked_keys(texts: DataFrame) -> DataFrame:
    """``key, linked``: the weak candidates with their other parts in scope, for each distinct ``text`` that has any."""
    text = F.coalesce(F.col("text"), F.lit(""))
    weak = texts.where(F.regexp_like(text, F.lit(WEAK_KEY)) & (F.regexp_like(text, F.lit(ACCESS)) | F.regexp_like(text, F.lit(ACCOUNT))))
    found = saved(weak.select(
        text_key(text).alias("key"), spans(text, WEAK_KEY, "key").alias("weak"),
        F.concat(spans(text, ACCESS, "access"), spans(text, ACCOUNT, "account"), spans(text, ENDPOINT, "endpoint")).alias("parts"),
    ).dropDuplicates(["key"]), "secret-parts")
    # A long span is dealt to every bucket that it covers, a part also to those beside them.
    covered = lambda span, more: F.explode(F.sequence(F.floor(F.col(f"{span}.start") / SCOPE) - more, F.floor(F.col(f"{span}.end") / SCOPE) + more))
    candidates = found.select("key", F.explode("weak").alias("span")).withColumn("bucket", covered("span", 0))
    parts = found.select("key", F.explode("parts").alias("part")).withColumn("bucket", covered("part", 1))
    has = lambda kind: F.max(F.col("part.kind") == kind)
    return (
        candidates.join(parts, ["key", "bucket"])
        .where((F.col("part.start") - F.col("span.end") <= SCOPE) & (F.col("span.start") - F.col("part.end") <= SCOPE))
        .groupBy("key", "span").agg(has("access").alias("access"), (has("account") & has("endpoint")).alias("login"))
        .where("access or login")
        .groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("linked"))
    )


def scan(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a struct of ``base`` and ``all`` spans, each sorted by start, then kind.

    Null counts as empty; texts without secrets get empty arrays.  Each row
    is scanned on its own, repeated or not, and other columns pass through.
    """
    out, key, linked = (fresh_name(docs, n) for n in ("found", "text_key", "linked"))
    keys = saved(linked_keys(docs.select(F.col(f"`{text}`").alias("text"))), "secret-links")
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    joined = docs.withColumn(key, text_key(value)).join(keys.select(F.col("key").alias(key), F.col("linked").alias(linked)), key, "left")
    base = F.sort_array(F.concat(spans(value, ASSIGN, "assign", (2, ASSIGN_VALUE)), spans(value, ACCESS, "access"), spans(value, HEX, "hex")))
    linked_spans = F.coalesce(F.col(linked), F.array().cast(keys.schema["linked"].dataType))
    both = let(base, lambda b: F.struct(b.alias("base"), F.sort_array(F.concat(b, linked_spans)).alias("all")))
    return joined.withColumn(out, both).select(*(f"`{c}`" for c in docs.columns), out), out


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``MASK``; overlapping spans give one mask."""
    scanned, out = scan(docs, text)
    value = F.col(f"`{text}`")

    def hide(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.concat(
            F.substring(value, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap).alias("text"))

    masked = F.aggregate(F.col(out)["all"], F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide,
                         lambda x: F.concat(x["text"], F.substring(value, x["at"] + 1, F.length(value))))
    return scanned.withColumn(text, F.when(F.size(F.col(out)["all"]) > 0, masked).otherwise(value)).drop(out)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    scanned, out = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.col(out)["base"]
    n = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", n("assign"), n("access"), n("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.col(out)["all"]).alias("spans"))

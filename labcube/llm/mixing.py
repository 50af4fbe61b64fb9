"""Mixing sources to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no source may
be repeated more than ``MAX_EPOCHS`` times.  What a capped source can't take
is shared out again by weight among the others until no target is above its
cap.  The result of that loop is known in closed form: every source takes
``min(cap, level * weight)`` for one common level, found by sorting the sources
by cap per weight and running two sums over them.

The documents of a source are then taken as whole repetitions plus a
fractional one.  For the fractional one they are put in a seeded random order
and taken until the source's target is met; the document at the boundary
gives only its first words.  Running sums are made per (source, bucket) and then
over the buckets' totals, so a source with a third of all rows is spread over
many tasks.

To write the mixed corpus, a source needs only its number of whole repetitions and
the place in the random order where the fractional one ends, so the texts
themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcube.llm.common import SPACE_CLASS, SPACES, WORD, fresh_name, numbered, read_table, saved, words

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# Parts of each source that are ordered on their own; a part should fit a task.
BUCKETS = 1024
# Sources that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Weights go to the sources in order of name, by code point with null last,
    and repeat.  A source without words has a target of 0.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    sized = sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), place))
    sized = sized.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # Sources fill up in this order; those before a row are full when the level reaches it.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    all_rows = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    leveled = (
        sized
        .withColumn("budget", F.sum("source_size").over(all_rows) * F.lit(float(total_share)))
        .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("full")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(all_rows))
    )
    # No level holds where even all caps together stay below the budget: then each source gives its cap.
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return leveled.select("source", "source_size", target.alias("target"))


def random_place(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(f"`{column}`"))


def plan(docs: DataFrame, key: str, size: Column, source: str = "source", order: str | None = None, seed: int = SEED,
         **mix) -> DataFrame:
    """``key, size, source, source_size, target, taken`` for every row of ``docs``, with its place in the order.

    ``taken`` is the number of words the mix takes from the row, repeats
    counted: at most ``max_epochs`` times its size.  A null source is a source of
    its own; rows without words take nothing; repeated rows are separate rows.
    The random order comes from the seed and the column ``order`` (by default the
    key), so reruns agree.
    """
    order = random_place(order or key, seed)
    rows = saved(docs.select(key, F.col(f"`{source}`").alias("source"), size.cast("long").alias("size"), order.alias("ord")), "mix")
    rows = rows.withColumn("bucket", F.pmod(F.col("ord"), F.lit(BUCKETS)))
    parts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), **mix)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    starts = offsets.join(targets, same(offsets, targets, "source")).select(
        offsets["source"], "bucket", "offset", "source_size", "target")
    in_part = Window.partitionBy("source", "bucket").orderBy("ord", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
    joined = rows.join(starts, same(rows, starts, "source", "bucket"))
    target = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    extra = target - whole * F.col("source_size") - F.col("offset") - F.col("ahead")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), extra))
    return joined.select(key, "size", rows["source"], "source_size", "target", taken.cast("long").alias("taken"),
                         whole.alias("whole"), rows["bucket"], "ord")


def word_count(text: Column) -> Column:
    return F.size(words(text))


def mix(docs: DataFrame, text: str = "text", source: str = "source", seed: int = SEED, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its columns unchanged.

    A document taken for part of a repetition gives its first words, with the
    white space between them.
    """
    row, name, cut, copy = (fresh_name(docs, n) for n in ("row", "cut_source", "cut", "copy"))
    rows = numbered(docs, row)
    planned = plan(rows, row, word_count(F.col(f"`{text}`")), source, order=text, seed=seed, **options)
    # The last document of each source's fractional repetition, and its number of words there if not all.
    extra = F.col("taken") - F.col("whole") * F.col("size")
    last = F.struct(F.struct("bucket", "ord", F.col(row).alias("row")).alias("place"), F.when(extra < F.col("size"), extra).alias("words"))
    cuts = saved(planned.groupBy("source").agg(F.max("whole").alias("whole"), F.max(F.when(extra > 0, last)).alias("last")), "mix-cuts")
    cuts = cuts.select(F.col("source").alias(name), F.struct("whole", "last").alias(cut))
    if cuts.count() <= BROADCAST_ROWS:
        cuts = F.broadcast(cuts)

    order, value = random_place(text, seed), F.col(f"`{text}`")
    place = F.struct(F.pmod(order, F.lit(BUCKETS)).alias("bucket"), order.alias("ord"), F.col(row).alias("row"))
    whole, end = F.col(cut)["whole"].cast("int"), F.col(cut)["last"]
    times = whole + F.when(place <= end["place"], 1).otherwise(0)
    filled = rows.where(F.btrim(value, F.lit(SPACES)) != "").join(cuts, F.col(f"`{source}`").eqNullSafe(F.col(name)))
    repeated = filled.withColumn(copy, F.explode(F.transform(F.array_repeat(F.lit(0), times), lambda _, i: i)))
    first = F.array_join(F.slice(F.regexp_extract_all(value, F.lit(f"{SPACE_CLASS}*{WORD}"), F.lit(0)), F.lit(1), end["words"].cast("int")), "")
    in_part = (F.col(copy) == whole) & (place == end["place"]) & end["words"].isNotNull()
    return repeated.withColumn(text, F.when(in_part, first).otherwise(value)).select(*(f"`{c}`" for c in docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = plan(docs, "doc_id", word_count(F.col("text")))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")

"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids, with a separator id after each
document and no index.  The files are read in blocks of equal size, wherever
those fall.  Each block finds its separators with one vectorised comparison and
returns the lengths of the documents that end in it, the first of which may
have begun in a block before, and the tokens left over at its end.  A running sum
over the blocks of a file then gives each document its number and the start of
its first part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcube.llm.common import saved
from labcube.llm.files import opened

BLOCK_BYTES = 8 << 20
ENDS = "file string, block long, first_token long, n_tokens long, ends array<long>"


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, first_token, n_tokens`` for every document of the flat files in a folder.

    Documents are numbered from 0 within a file, ``first_token`` is the place of their first id in
    the file, and separators don't count.  Empty documents have 0 tokens.  Ids after a
    file's last separator are a document of their own, if there are any.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                with opened(file) as source:
                    source.seek(block * step * width)
                    ids = np.frombuffer(source.read(step * width), dtype)
                ends = np.flatnonzero(ids == separator) + block * step
                yield pa.RecordBatch.from_arrays([
                    pa.array([file]), pa.array([block]), pa.array([block * step]), pa.array([len(ids)]),
                    pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "first_token", "n_tokens", "ends"])

    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / (step * width)))).alias("block"))
    found = saved(blocks.repartition("file", "block").mapInArrow(scan, ENDS), "separators")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"), (F.col("first_token") + F.col("n_tokens")).alias("stop"))
    starts = sums.select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("start"))
    ended = found.join(starts, ["file", "block"]).select(
        "file", "documents", F.posexplode(F.transform("ends", lambda e, i: F.struct(
            F.coalesce(F.get("ends", i - 1) + 1, F.col("start")).alias("first"), e.alias("end")))).alias("i", "d"))
    ended = ended.select("file", (F.col("documents") + F.col("i")).alias("document"), F.col("d.first").alias("first_token"), (F.col("d.end") - F.col("d.first")).alias("n_tokens"))
    rest = sums.groupBy("file").agg(F.sum("n").cast("long").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("first_token"), F.max("stop").alias("stop"))
    rest = rest.where("stop > first_token").select("file", "document", "first_token", (F.col("stop") - F.col("first_token")).alias("n_tokens"))
    return ended.unionByName(rest)

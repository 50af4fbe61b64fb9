"""Size-checked broadcast of lookup tables.

Metadata lookups are joined to the largest fact tables.  Broadcasting them
avoids shuffling the facts, but only a lookup whose size has been checked may
be broadcast.  ``bounded_broadcast`` caches the lookups, counts
their rows in one Spark job, and hints a broadcast only for
those that fit; a larger lookup is returned unhinted, so the planner falls
back to a shuffled join (and AQE may still convert it at run time from
measured sizes).  Cached blocks lost with an executor are recomputed from the
lookup's lineage, which reads only metadata tables.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcube.sources.tables import Tables

# Value rows that a task sorts or groups at most, on average, and at least before work is split over more cores.
MOST_PER_TASK, LEAST_PER_TASK = 1_000_000, 50_000


def dealt(tables: Tables, df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by its keys (the event, if none are given) over tasks whose number grows with the value table.

    So the memory of a task doesn't grow with the tables.  Frames dealt by the same key meet without
    being moved again, as do rows that are grouped by it.
    """
    rows = tables.value_rows
    spread = min(tables.spark.sparkContext.defaultParallelism, math.ceil(rows / LEAST_PER_TASK))
    return df.repartition(max(1, spread, math.ceil(rows / MOST_PER_TASK)), *(keys or ("programstageinstanceid",)))


# Cached lookups of the open ``released_lookups`` blocks, innermost last.
_scopes: list[list[DataFrame]] = []


@contextmanager
def released_lookups():
    """Unpersist the lookups cached inside the block when it ends.

    Loops that build fresh lookups per step (per month, per micro-batch) use
    it so that cached lookups do not pile up in the session.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for df in _scopes.pop():
            df.unpersist()


def bounded_broadcast_all(frames: list[DataFrame], max_rows: int) -> list[DataFrame]:
    """Broadcast-hint each frame that has at most ``max_rows`` rows."""
    if not frames:
        return []
    cached = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in frames]
    if _scopes:
        _scopes[-1].extend(cached)
    probes = [df.select(F.lit(i).alias("lookup")) for i, df in enumerate(cached)]
    sizes = {r["lookup"]: r["rows"] for r in reduce(DataFrame.unionAll, probes).groupBy("lookup").agg(
        F.count(F.lit(1)).alias("rows")).collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= max_rows else df for i, df in enumerate(cached)]


def counted_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Like ``bounded_broadcast``, for frames that grow with the data: counts without caching."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hinted ``df`` if it has at most ``max_rows`` rows, else ``df``."""
    return bounded_broadcast_all([df], max_rows)[0]

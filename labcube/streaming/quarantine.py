"""Continuous validation of arriving value rows.

Value rows are read as a stream; events and elements are tables.  Exact
copies are dropped however far apart they arrive, and each distinct row gets
the same issue rule as the batch load.  A copy was entered at the same time as
its original, so each micro-batch is compared only with those earlier rows that
were entered within the span of its own; no state is kept in memory.  Each
micro-batch writes its clean and quarantined rows to separate folders of one
attempt and commits it last; a batch replayed after a stop finds its commit and
is skipped, so rows are neither lost nor repeated.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.operators.sizing import dealt, released_lookups
from labcube.session import location_key, work_dir
from labcube.sources.ingest import VALUE_ISSUE_SCHEMA, value_issues
from labcube.sources.schemas import SCHEMAS
from labcube.sources.tables import Tables, load_tables
from labcube.streaming.cube import CubeState
from labcube.streaming.sources import table_stream

VALUE_COLS = [f.name for f in SCHEMAS["trackedentitydatavalue"].fields]


def written_rows(state: CubeState, attempts: list[str]) -> DataFrame:
    """Clean and quarantined rows of some attempts, with their issue."""
    return state.read(attempts, "clean", VALUE_ISSUE_SCHEMA).unionByName(state.read(attempts, "quarantine", VALUE_ISSUE_SCHEMA))


def new_rows(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of the batch that no earlier row equals, NULLs included."""
    # As text, since a Python datetime would be shifted by the machine's time zone.
    first, last = batch.agg(F.min("created").cast("string"), F.max("created").cast("string")).first()
    at, time = F.col("created"), lambda text: F.lit(text).cast("timestamp_ntz")
    within = at.isNull() | at.between(time(first), time(last))
    return batch.subtract(earlier.filter(within).select(*VALUE_COLS))


def _write_batch(batch: DataFrame, batch_id: int, state: CubeState, tables: Tables) -> None:
    folder = state.batch_folder(batch_id)
    if folder.committed():
        return
    done = state.committed()
    tables = tables.replace(trackedentitydatavalue=batch)
    rows = dealt(tables, batch)
    if done:
        rows = new_rows(rows, dealt(tables, written_rows(state, done)))
    events = dealt(tables, tables.programstageinstance.select("programstageinstanceid"))
    attempt = folder.new_attempt()
    flagged = value_issues(rows, events, tables.dataelement).persist(StorageLevel.MEMORY_AND_DISK)
    flagged.filter(F.col("issue").isNull()).write.parquet(os.path.join(attempt, "clean"))
    flagged.filter(F.col("issue").isNotNull()).write.parquet(os.path.join(attempt, "quarantine"))
    flagged.unpersist()
    folder.commit(attempt)


def validate_stream(spark: SparkSession, values: DataFrame, tables: Tables, state_dir: str,
                    available_now: bool = True):
    state = CubeState(spark, os.path.join(state_dir, "state"))

    def step(batch: DataFrame, batch_id: int) -> None:
        with released_lookups():
            _write_batch(batch, batch_id, state, tables)

    writer = values.select(*VALUE_COLS).writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def validated_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every committed row so far, clean and quarantined, with its issue."""
    state = CubeState(spark, os.path.join(state_dir, "state"))
    return written_rows(state, state.committed())


def streaming_event_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the folder's value rows as a stream; return every row written."""
    state_dir = work_dir(spark, "streaming", "validated-values", location_key(data_dir))
    tables = load_tables(spark, data_dir)
    validate_stream(spark, table_stream(spark, data_dir, "trackedentitydatavalue"), tables, state_dir).awaitTermination()
    return validated_rows(spark, state_dir)

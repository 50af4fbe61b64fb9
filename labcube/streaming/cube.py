"""Continuously maintained count cubes.

Events and value rows arrive as two streams, in any order and with any delay
between an event and its values.  Both are unioned into one stream so that a
single ``foreachBatch`` owns the state, which is kept by month of the specimen.
Each micro-batch:

1. finds the months of its events, and those of its value rows by their events;
   values whose event has not arrived yet wait for it in a holding area,
2. writes its rows by month, and months that had rows before anew, each as a whole,
3. recounts these months with the batch cube, and merges them into the aggregate
   table.

A manifest names the folder that holds each month now, so a batch reads and writes only
the months that it touches; of all others it reads event ids, to place late values.
Recounting whole months makes the result independent of arrival order,
lateness and exact copies: after both streams are consumed, the cube
equals the batch report over the same rows.  Nothing is dropped for lateness,
so no watermark is used.

Every batch writes into a fresh attempt folder and is committed by a marker
written last; a batch replayed after a stop finds its marker and is skipped,
so a restart neither loses nor double-counts rows.  Stream progress lives in
the query checkpoint under the shared checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators.cube import CubeSpec, month_counts, period_lookup, with_periods
from labcube.operators.eav import VALUE_KEY
from labcube.operators.sizing import counted_broadcast, released_lookups
from labcube.plans.incremental import left_by, merge_months
from labcube.plans.publish import RunFolder, committed_attempts
from labcube.plans.reports import RESULT_WARD, SAMPLE_WARD
from labcube.session import location_key, run_timestamp, work_dir
from labcube.sources.schemas import COUNTS_SCHEMA, SCHEMAS
from labcube.sources.tables import Tables, load_tables
from labcube.streaming.sources import table_stream

EVENT_COLS = [f.name for f in SCHEMAS["programstageinstance"].fields]
# What the cube counts of a value row; when and by whom it was entered isn't kept.
VALUE_SCHEMA = T.StructType([SCHEMAS["trackedentitydatavalue"][c] for c in VALUE_KEY])


def arrivals(events: DataFrame, values: DataFrame) -> DataFrame:
    """One stream of both kinds of rows, tagged with their kind."""
    ev = events.select(F.lit("event").alias("kind"), F.struct(*EVENT_COLS).alias("event"),
                       F.lit(None).cast(VALUE_SCHEMA).alias("row"))
    va = values.select(F.lit("value").alias("kind"), F.lit(None).cast(SCHEMAS["programstageinstance"]).alias("event"),
                       F.struct(*VALUE_KEY).alias("row"))
    return ev.unionByName(va)


# The tables that are kept by month.
PARTS = {"events": SCHEMAS["programstageinstance"], "values": VALUE_SCHEMA, "cube": COUNTS_SCHEMA}
MANIFEST_SCHEMA = "part STRING, of STRING, folder STRING"
# Stands for the month of events without a date.
UNDATED = "undated"
# Stands for the month of values whose event has not arrived.
WAITING = "waiting"


class CubeState:
    """Committed micro-batches of a maintained cube."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def batch_folder(self, batch_id: int) -> RunFolder:
        return RunFolder(self.spark, os.path.join(self.root, f"batch={batch_id:012d}"))

    def committed(self) -> list[str]:
        """Attempt folders of committed batches, oldest first."""
        return committed_attempts(self.spark, os.path.join(self.root, "batch=*"))

    def read(self, attempts: list[str], part: str, schema) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(a, part) for a in attempts])

    def manifest(self, attempt: str | None) -> dict[tuple[str, str], str]:
        """The folder of each part and month after a batch: one entry per month of history."""
        if attempt is None:
            return {}
        found = self.spark.read.json(os.path.join(attempt, "manifest"), schema=MANIFEST_SCHEMA).collect()
        return {(r["part"], r["of"]): r["folder"] for r in found}

    def months(self, manifest: dict[tuple[str, str], str], part: str, only: set[str] | None = None) -> DataFrame:
        """The rows of a part in all months, or in some."""
        folders = [f for (p, of), f in manifest.items() if p == part and (only is None or of in only)]
        return self.read(folders, "", PARTS[part])

    def write(self, rows: DataFrame, attempt: str, part: str, folder: str | None = None) -> dict[tuple[str, str], str]:
        """Writes rows by their month ``of``; returns the manifest's entries for them."""
        path = os.path.join(attempt, folder or part)
        rows.hint("rebalance", "of").write.partitionBy("of").parquet(path)
        written = self.spark.read.schema(T.StructType([*PARTS[part].fields, T.StructField("of", T.StringType())])).parquet(path)
        return {(part, r["of"]): os.path.join(path, f"of={r['of']}") for r in written.select("of").distinct().collect()}

    def latest_datavalue(self, metadata: Tables) -> DataFrame:
        """The aggregate table with all cells published so far."""
        done = self.committed()
        return left_by(metadata, RunFolder(self.spark, os.path.join(done[-1], "published")).committed()).datavalue if done else metadata.datavalue

    def latest_cube(self) -> DataFrame:
        done = self.committed()
        return self.months(self.manifest(done[-1] if done else None), "cube")


def month_of(startdate: Column) -> Column:
    return F.coalesce(F.date_format(startdate, "yyyyMM"), F.lit(UNDATED)).alias("of")


def process_batch(batch: DataFrame, batch_id: int, state: CubeState, metadata: Tables, spec: CubeSpec,
                  cfg: Config) -> None:
    folder = state.batch_folder(batch_id)
    if folder.committed():
        return
    before = (state.batch_folder(batch_id - 1).committed() or next(reversed(state.committed()), None)) if batch_id else None
    manifest, attempt = state.manifest(before), folder.new_attempt()
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    events = batch.filter(F.col("kind") == "event").select("event.*")
    events = events.select("*", month_of(F.col("executiondate")))
    values = batch.filter(F.col("kind") == "value").select("row.*").unionByName(
        state.read([before] if before else [], "waiting", VALUE_SCHEMA))

    event = "programstageinstanceid"
    months = events.select(event, "of")
    if manifest:
        stored = state.months(manifest, "events").select(event, month_of(F.col("executiondate")))
        if values.count() <= cfg.max_broadcast_rows:
            stored = stored.join(F.broadcast(values.select(event)), event, "left_semi")
        months = months.unionByName(stored)
    months = counted_broadcast(months.dropDuplicates([event]), cfg.max_broadcast_rows)
    # Each value row is moved to its month once; what else is asked of the rows is read from there.
    placed = values.join(months, event, "left").withColumn("of", F.coalesce("of", F.lit(WAITING)))
    arrived = state.write(placed, attempt, "values", "arrived-values")
    waiting = arrived.pop(("values", WAITING), None)
    state.read([waiting] if waiting else [], "", PARTS["values"]).write.parquet(os.path.join(attempt, "waiting"))
    arrived |= state.write(events, attempt, "events", "arrived-events")
    batch.unpersist()

    touched = {of for _, of in arrived}
    after = {**manifest, **arrived}
    for part in ("events", "values"):
        # Months that had rows are written anew, each as a whole.
        known = [(of, f) for (p, of), f in [*manifest.items(), *arrived.items()] if p == part and (part, of) in manifest and (part, of) in arrived]
        if known:
            rows = [state.read([f], "", PARTS[part]).withColumn("of", F.lit(of)) for of, f in known]
            after |= state.write(reduce(DataFrame.unionByName, rows), attempt, part)
    after = {k: f for k, f in after.items() if k[0] != "cube" or k[1] not in touched}

    tables = metadata.replace(programstageinstance=state.months(after, "events", touched), trackedentitydatavalue=state.months(after, "values", touched))
    counts = month_counts(tables, cfg, spec).persist(StorageLevel.MEMORY_AND_DISK)
    after |= state.write(with_periods(counts, period_lookup(metadata, cfg)).select("*", month_of(F.col("startdate"))), attempt, "cube")
    published = RunFolder(state.spark, os.path.join(before, "published")).committed() if before else None
    if published:
        left = left_by(metadata, published)
        metadata = metadata.replace(period=left.period, datavalue=left.datavalue)
    merge_months(metadata, counts, os.path.join(attempt, "published"), cfg, run_timestamp(state.spark), published)
    state.spark.createDataFrame([(*k, f) for k, f in after.items()], MANIFEST_SCHEMA).coalesce(1).write.json(os.path.join(attempt, "manifest"))
    folder.commit(attempt)


def maintain_cube(
    spark: SparkSession,
    events: DataFrame,
    values: DataFrame,
    metadata: Tables,
    state_dir: str,
    spec: CubeSpec = RESULT_WARD,
    cfg: Config = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Start the maintaining query; returns the StreamingQuery."""
    state = CubeState(spark, os.path.join(state_dir, "state"))

    def step(batch: DataFrame, batch_id: int) -> None:
        with released_lookups():
            process_batch(batch, batch_id, state, metadata, spec, cfg)

    writer = (
        arrivals(events, values)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, data_dir: str, job: str, spec: CubeSpec, max_files: int | None = None) -> DataFrame:
    """Consume everything available in the folder's event and value tables; return the cube."""
    state_dir = work_dir(spark, "streaming", job, location_key(data_dir))
    metadata = load_tables(spark, data_dir)
    events = table_stream(spark, data_dir, "programstageinstance", max_files)
    values = table_stream(spark, data_dir, "trackedentitydatavalue", max_files)
    query = maintain_cube(spark, events, values, metadata, state_dir, spec)
    query.awaitTermination()
    return CubeState(spark, os.path.join(state_dir, "state")).latest_cube()


# ---- jobs over a folder of tables


def streaming_result_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship cube maintained from event and value streams."""
    return run_to_end(spark, data_dir, "streaming_result_ward_counts", RESULT_WARD)


def streaming_sample_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism x sample x ward cube maintained from event and value streams."""
    return run_to_end(spark, data_dir, "streaming_sample_ward_counts", SAMPLE_WARD)

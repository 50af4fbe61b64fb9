"""Session settings and shared storage locations.

Jobs write snapshots and streaming checkpoints under the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``.  The folder is read from
the session; the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import re
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_RUN_TS

RUN_TS_CONF = "spark.labcube.runTime"

# Settings the jobs rely on.  AQE re-plans joins and coalesces shuffle
# partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (for local runs and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("labcube")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, the same in every session.

    ``spark.checkpoint.dir`` names it.  Where only ``setCheckpointDir`` was called, Spark has
    added a folder of this session's own to the given one, which is left off again.
    """
    context = spark.sparkContext
    found = context.getConf().get("spark.checkpoint.dir", None)
    if not found and context.getCheckpointDir():
        found = os.path.dirname(context.getCheckpointDir().rstrip("/"))
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs keep snapshots and checkpoints "
            "in that shared folder"
        )
    return found.removeprefix("file:").rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A location under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "labcube", *parts)


# Raised when counting or publishing rules change, so that no run reuses output of the old rules.
LAYOUT_VERSION = 2


def location_key(data_dir: str) -> str:
    """A short key for a table folder that doesn't depend on the working folder."""
    path = data_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    return hashlib.sha1(f"{LAYOUT_VERSION} {path.rstrip('/')}".encode()).hexdigest()[:12]


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A key for the present files of some tables: their paths, sizes and modification times."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{LAYOUT_VERSION} {tuple(found)}".encode()).hexdigest()[:12]


def run_timestamp(spark: SparkSession, run_ts: datetime | str | None = None) -> datetime:
    """The logical run time of a publishing job (UTC).

    Taken from the argument, else from ``spark.labcube.runTime``, else the
    library default, so that reruns are repeatable.
    """
    if run_ts is None:
        run_ts = spark.conf.get(RUN_TS_CONF, None) or DEFAULT_RUN_TS
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)

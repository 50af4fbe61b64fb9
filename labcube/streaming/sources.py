"""Streaming reads of the laboratory tables.

A table folder that receives new Parquet files is read as a file stream with
its declared schema.  A table stored as one file is read through a glob that
names exactly that file, since the file source watches folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from labcube.sources.schemas import SCHEMAS


def stream_path(root: str, name: str) -> str:
    path = os.path.join(root, f"{name}.parquet")
    if "://" in path or os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))

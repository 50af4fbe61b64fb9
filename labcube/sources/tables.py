"""Loading the laboratory and metadata tables.

``Tables`` is a lazy bundle: each table is read on first use, with its
declared schema, from ``<root>/<name>.parquet`` (a file or a folder of part
files).  Bundles can also be built from DataFrames, which is how tests feed
hand-made rows and how streaming jobs pass micro-batches through the same
operators.
"""

from __future__ import annotations

import os
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from labcube.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; type mismatches fail the read."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Named input DataFrames, loaded on first access."""

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._value_rows: int | None = None

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, loader=lambda name: read_table(spark, root, name))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    @property
    def value_rows(self) -> int:
        """Rows of the value table, the largest one; counted once."""
        if self._value_rows is None:
            self._value_rows = self.trackedentitydatavalue.count()
        return self._value_rows

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle that shares this one's tables except for the given ones."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, loader=self._loader, frames=merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_path(spark, root)

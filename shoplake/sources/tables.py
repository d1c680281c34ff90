"""Warehouse tables stored as Parquet, one file or folder per table under a root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The change logs a version reducer works on, with the column that names an entity.
CHANGE_LOGS = (
    "customer_order_log",
    "order_item_log",
    "bonus_point_log",
    "purchase_order_log",
    "purchase_item_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a warehouse table; column pruning and filters push into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a warehouse table as a file stream.

    A table may be a folder of Parquet files (each new file is new data) or a single
    file; a single file is addressed by a one-file glob, since the file source lists
    folders.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Warehouse:
    """Lazy handles on the warehouse tables under one root folder.

    ``frames`` replaces named tables with given DataFrames, which is how a job runs
    on a limited view of the warehouse (a backfill day, or rows built by a test).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, materialize: bool = False,
                 derived: dict | None = None):
        self.spark = spark
        self.root = root
        self.frames = dict(frames or {})
        self.materialize = materialize
        # Derived frames that are stored already, such as those of a nightly load.
        self._derived: dict = dict(derived or {})

    def derived(self, key, build) -> DataFrame:
        """A frame derived from the tables, built once per warehouse handle.

        With ``materialize`` the frame is written once as a Parquet table in a new
        folder under the session's shared folder the first time it is asked for: jobs
        that reuse the same derived frame many times, such as a batch of rules, then
        read it back (with column pruning and filter pushdown) instead of recomputing
        it, their plans stay small, and a lost executor costs a re-read rather than a
        recomputation from the raw logs.
        """
        if key not in self._derived:
            df = build()
            if self.materialize:
                from shoplake.session import job_folder
                path = job_folder(self.spark, "derived")
                df.write.parquet(path)
                df = self.spark.read.parquet(path)
            self._derived[key] = df
        return self._derived[key]

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"no table {name!r}")
        return read_table(self.spark, self.root, name)

    def with_frames(self, **frames: DataFrame) -> "Warehouse":
        merged = dict(self.frames)
        merged.update(frames)
        return Warehouse(self.spark, self.root, merged, self.materialize)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

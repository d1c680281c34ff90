"""Warehouse table writes.

Tables are Parquet folders. A job that replaces a table it also reads writes the new
contents to a fresh folder first and only then repoints readers (``TableVersions``);
Spark never overwrites a folder it is reading from.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import job_folder, shared_folder


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return a reader over the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_overwrite_by_name(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows, matching columns by name rather than by position."""
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} BY NAME SELECT * FROM {{rows}}", rows=df)


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace one partition of the table at ``path``, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def append_new_keys(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key the table does not hold yet.

    The new rows are first made distinct on the key, then anti-joined against the
    stored keys and staged in the shuffle before the append, so a rerun of the same
    input appends nothing. Stored rows are never removed.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(key)
    stored = read_or_none(spark, path, df)
    if stored is not None:
        fresh = fresh.join(stored.select(*key), key, "left_anti")
        # Materialize before writing into the folder the anti-join reads.
        shared_folder(spark)
        fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write some rows to a new shared folder and read them back.

    Spark then knows their size, and joins a few of them to a large table without shuffling that table.
    With ``by``, a column of few values, a filter on it reads only the rows that it keeps.
    """
    path = job_folder(df.sparkSession, name)
    rows = df.sparkSession.read.schema(df.schema)
    if by is None:
        df.write.parquet(path)
        return rows.parquet(path)
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return rows.parquet(path).select(*df.columns)


def matched(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The rows whose keys ``others`` holds, or with ``left_anti`` those whose keys it lacks; nulls are alike."""
    same = [F.col(f"rows.`{k}`").eqNullSafe(F.col(f"others.`{k}`")) for k in keys]
    return rows.alias("rows").join(others.select(*keys).alias("others"), same, how)


def read_or_none(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    try:
        return spark.read.schema(like.schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class TableVersions:
    """Tables under ``root`` that change together, a version at a time.

    The rows of a table are dealt to parts by a hash of their key. A write stores new folders
    for the parts that it changes and then one small version file that names the folder of
    every part of every table. That file appears at once, so readers see all of a write or
    nothing, and a job can read a version while it writes the next. Small updates leave the
    folders of other parts as they are; a large table needs more ``parts``.

    A job that may be run again, such as a stream's batch, names itself as ``writer``: it then
    starts from the newest version that it did not write itself.
    """

    PART = "key_part"
    REMOVED = "key_removed"
    # Changed rows stay beside a table's parts until they take this share of its size.
    CHANGED_SHARE = 0.1

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def files(self, path: str):
        """The Hadoop file system of ``path`` and the path as its own type."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def size(self, folders: Iterable[str]) -> int:
        """Bytes in some folders under the root."""
        return sum(fs.getContentSummary(place).getLength() for fs, place in (self.files(f"{self.root}/{f}") for f in folders))

    def listed(self, path: str, start: str) -> list[str]:
        fs, place = self.files(path)
        names = [status.getPath().getName() for status in fs.listStatus(place)] if fs.exists(place) else []
        return sorted(name for name in names if name.startswith(start))

    def draft(self, writer: str | None = None) -> "Draft":
        """The tables as they are now, to read and to change; without ``writer``'s own versions."""
        names = [n for n in self.listed(self.root, "v=") if writer is None or f"-{writer}-" not in n]
        if not names:
            return Draft(self, writer, {}, {})
        fs, place = self.files(f"{self.root}/{names[-1]}")
        stream = fs.open(place)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Draft(self, writer, **json.loads(text))

    def current(self, schema=None, name: str = "rows") -> DataFrame | None:
        """The newest version of a table; None if it was never written."""
        return self.draft().table(name, schema)


class Draft:
    """One version of some tables, with changes that others see after ``commit``."""

    def __init__(self, target: TableVersions, writer: str | None, tables: dict, notes: dict):
        self.target = target
        self.writer = writer
        # name: {"schema": ..., "folders": {part: folder}}, and "changes": folder, "keys": [...] after an ``amend``
        self.tables = tables
        self.notes = notes  # small facts that a job keeps with the version, such as the last day loaded

    def _part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(self.target.parts)).cast("int")

    def table(self, name: str = "rows", schema=None, parts: Iterable[int] | None = None) -> DataFrame | None:
        """A table's rows, or only those of some parts."""
        if name not in self.tables:
            return None
        spark, stored = self.target.spark, self.tables[name]
        schema = schema or StructType.fromJson(stored["schema"])
        wanted = stored["folders"] if parts is None else {str(p) for p in parts} & set(stored["folders"])
        folders = [f"{self.target.root}/{stored['folders'][p]}" for p in sorted(wanted)]
        rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        if "changes" not in stored:
            return rows
        changes, keys = self._changes(name), stored["keys"]
        if parts is not None:
            changes = changes.where(self._part(keys[0]).isin([int(p) for p in parts]))
        return (matched(rows, changes, keys, "left_anti")
                .unionByName(changes.where(~F.col(self.target.REMOVED)).select(*schema.names)))

    def _changes(self, name: str) -> DataFrame:
        """Changed rows, and a marked row for each removed key."""
        stored = self.tables[name]
        schema = StructType.fromJson(stored["schema"]).add(self.target.REMOVED, "boolean")
        return self.target.spark.read.schema(schema).parquet(f"{self.target.root}/{stored['changes']}")

    def replace(self, rows: DataFrame, key: str, name: str = "rows", parts: Iterable[int] | None = None) -> None:
        """Store ``rows`` as the whole table, or as all rows of the given parts."""
        folder = f"rows/{name}-{uuid.uuid4().hex}"
        path, part = f"{self.target.root}/{folder}", self.target.PART
        (rows.withColumn(part, self._part(key)).hint("rebalance", part)
         .write.partitionBy(part).parquet(path))
        written = {n.split("=")[1]: f"{folder}/{n}" for n in self.target.listed(path, f"{part}=")}
        kept = {} if parts is None else {p: f for p, f in self.tables.get(name, {"folders": {}})["folders"].items()
                                         if int(p) not in set(parts)}
        self.tables[name] = {"schema": rows.schema.jsonValue(), "folders": kept | written}

    def merge(self, updates: DataFrame, key: str, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
              name: str = "rows") -> list[int]:
        """Replace the parts that hold the updates' keys by ``combine(their rows, updates)``.

        The old rows are None for a new table. Returns the parts, at most as many as the table has.
        """
        if "changes" in self.tables.get(name, {}):
            self.replace(self.table(name), key, name)
        updates = updates.persist()
        parts = [row[0] for row in updates.select(self._part(key)).distinct().collect()]
        if parts or name not in self.tables:
            self.replace(combine(self.table(name, parts=parts), updates), key, name, parts)
        updates.unpersist()
        return parts

    def amend(self, updates: DataFrame, keys: list[str], combine: Callable[[DataFrame, DataFrame], DataFrame],
              name: str = "rows") -> None:
        """Replace the rows with the updates' keys by ``combine(those rows, updates)``, without rewriting the table.

        For updates that are few against the table but spread over all of its parts. Changed rows go to one
        folder beside the parts, and readers see them in place of the old ones. Once they are a tenth of
        the table, it is written anew. A table is dealt to parts by the first key; ``updates`` should be
        ``staged``, so that the table is not shuffled to find their rows.
        """
        target, stored = self.target, self.tables[name]
        names = StructType.fromJson(stored["schema"]).names
        touched = updates.select(*keys).distinct()
        found = combine(matched(self.table(name), touched, keys), updates).withColumn(target.REMOVED, F.lit(False))
        same = [F.col(f"touched.`{k}`").eqNullSafe(F.col(f"found.`{k}`")) for k in keys]
        rows = touched.alias("touched").join(found.alias("found"), same, "left").select(
            *[F.col(f"{'touched' if c in keys else 'found'}.`{c}`") for c in names],
            F.coalesce(f"found.{target.REMOVED}", F.lit(True)).alias(target.REMOVED))
        if "changes" in stored:
            rows = rows.unionByName(matched(self._changes(name), touched, keys, "left_anti"))
        folder = f"rows/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{target.root}/{folder}")
        self.tables[name] = {"schema": stored["schema"], "folders": stored["folders"], "changes": folder, "keys": keys}
        if target.size([folder]) > target.CHANGED_SHARE * target.size(stored["folders"].values()):
            self.replace(self.table(name), keys[0], name)

    def commit(self) -> None:
        """Make this the newest version."""
        names = self.target.listed(self.target.root, "v=")
        number = int(names[-1][2:].split("-")[0]) + 1 if names else 0
        name = f"{number:012d}-{self.writer or 'any'}-{uuid.uuid4().hex[:8]}"
        fs, unfinished = self.target.files(f"{self.target.root}/_{name}")
        stream = fs.create(unfinished)
        stream.write(json.dumps({"tables": self.tables, "notes": self.notes}).encode())
        stream.close()
        fs.rename(unfinished, self.target.files(f"{self.target.root}/v={name}")[1])

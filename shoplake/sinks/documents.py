"""A document index kept as versioned warehouse tables keyed by ``_id``.

``index`` writes whole documents (a document replaces any earlier one with the same
id, absent fields are gone); ``upsert`` updates only the supplied fields by id, keeps
every other field, and inserts unknown ids. Both read and rewrite only the parts of the
index that hold the incoming ids, into new folders, so a reader of the current version is
never disturbed and a rerun with the same input produces the same contents. ``search_index_write`` is the same operation
against a live index through the Elasticsearch connector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import shared_folder
from shoplake.sinks.tables import TableVersions

KEY = "_id"


class DocumentIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = TableVersions(spark, root)

    def current(self) -> DataFrame | None:
        return self.versions.current()

    def _write(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        draft = self.versions.draft()
        draft.merge(rows, KEY, combine)
        draft.commit()
        return draft.table()

    def index(self, docs: DataFrame) -> DataFrame:
        """Write whole documents by id; creates the index when missing.

        Documents without an id (no ``_id`` column, or a null one) get a generated one.
        """
        if KEY not in docs.columns:
            docs = docs.withColumn(KEY, F.lit(None).cast("string"))
        generated = docs.where(F.col(KEY).isNull()).withColumn(KEY, F.expr("uuid()"))
        shared_folder(self.spark)
        generated = generated.checkpoint()  # a repeated task must not invent other ids
        docs = docs.where(F.col(KEY).isNotNull()).dropDuplicates([KEY]).unionByName(generated)

        def replaced(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            return old.join(new.select(KEY), KEY, "left_anti").unionByName(new, allowMissingColumns=True)

        return self._write(docs, replaced)

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Set the update's fields by id (a null update value keeps the old one).

        Of several updates for one id the greatest row counts, compared column by column.
        """
        updates = (updates.groupBy(KEY).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in updates.columns])).alias("row"))
                   .select("row.*"))
        return self._write(updates, updated)


def updated(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``old`` documents with the non-null fields of ``new`` ones set by id, and new ids added."""
    if old is None:
        return new
    both = old.alias("old").join(new.alias("new"), F.col(f"old.{KEY}") == F.col(f"new.{KEY}"), "full")
    fields = [*old.columns, *[c for c in new.columns if c not in old.columns]]
    return both.select(*[F.coalesce(*[F.col(f"{side}.`{c}`") for side, frame in (("new", new), ("old", old))
                                      if c in frame.columns]).alias(c) for c in fields])


def search_index_write(df: DataFrame, index: str, options: dict, key: str | None = None,
                       operation: str = "index") -> None:
    """Write rows to a live search index through the Elasticsearch connector (untested here).

    ``operation`` is ``index`` (whole documents) or ``upsert`` (supplied fields only);
    with ``key`` the documents are addressed by that column, else ids are generated.
    """
    writer = df.write.format("org.elasticsearch.spark.sql").mode("append").option(
        "es.write.operation", operation)
    if key:
        writer = writer.option("es.mapping.id", key)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(index)

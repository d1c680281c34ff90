"""Document indexes: collections of ``(_id, source)`` JSON documents.

An index is read whole (a match-all scan). Two backends: a warehouse table of
``_id, source`` rows (the tested one) and, on clusters that carry the
Elasticsearch Spark connector, the index itself through that connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import table_path

DOCUMENT_SCHEMA = "_id string, source string"


def document_scan(spark: SparkSession, root: str, index: str, missing_ok: bool = True) -> DataFrame:
    """All documents of an index stored as a table under ``root``; a missing index reads as empty."""
    path = table_path(root, index)
    try:
        return spark.read.parquet(path).select("_id", "source")
    except Exception as exc:
        if missing_ok and ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
            return spark.createDataFrame([], DOCUMENT_SCHEMA)
        raise


def search_index_scan(spark: SparkSession, index: str, options: dict) -> DataFrame:
    """All documents of a live search index as ``(_id, source)``, through the connector.

    Needs the Elasticsearch Spark connector on the cluster's classpath (not bundled
    here, so this path is untested). ``options`` carries the connection settings
    (``es.nodes``, ``es.port``, credentials) supplied by the caller. A missing index
    reads as empty (``es.index.read.missing.as.empty``).
    """
    reader = (spark.read.format("org.elasticsearch.spark.sql")
              .option("es.index.read.missing.as.empty", "true")
              .option("es.read.metadata", "true"))
    for key, value in options.items():
        reader = reader.option(key, value)
    docs = reader.load(index)
    fields = [F.col(c) for c in docs.columns if c != "_metadata"]
    return docs.select(F.col("_metadata._id").alias("_id"), F.to_json(F.struct(*fields)).alias("source"))

"""Triggers and helpers shared by the streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_lines(spark, fmt: str = "text", path: str | None = None, options: dict | None = None) -> DataFrame:
    """A stream of text lines in a ``value`` column: new files of a folder (``text``)
    or a socket (``socket`` with ``host`` and ``port`` options, for demos only)."""
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains what is available and stops; otherwise a
    processing-time interval such as ``"3 seconds"``."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a stream's batch that a replay shares and a stream with a new checkpoint does not."""
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{query.replace('-', '')}.{batch_id}"


def start_batches(stream: DataFrame, handler, checkpoint: str, trigger: str | None = None,
                  output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer.foreachBatch(handler), trigger).start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""shoplake: e-commerce warehouse jobs on Spark DataFrames.

The package reduces order and purchasing change logs to their current state,
computes per-product sales, profit and purchasing metrics, evaluates the
operations team's retirement rules, moves listing documents between a search
index and the warehouse, publishes trailing order counters, answers keyword
searches over sales, counts words and matches line streams against a watchlist.

Layout:
  sources/    readers for warehouse tables, document indexes, text and JDBC
  sinks/      table, document-index and text writers
  functions/  Column expressions (dates, bands, JSON scrubbing, tokens)
  operators/  DataFrame -> DataFrame building blocks (versions, metrics, rules, ...)
  plans/      end-to-end jobs of (spark, warehouse_root) -> DataFrame
  streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"

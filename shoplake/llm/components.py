"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).head())


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: (node, root).

    ``links`` has two columns of node ids. Alternates two steps until nothing changes: every
    node's larger neighbours are linked to the node's smallest neighbour, then its smaller
    ones are. Each step is an aggregate and a join, so a node with very many links is never
    gathered in one task, and each result is a stored table. Roots themselves are left out;
    no links give no rows.
    """
    a, b = links.columns
    pairs = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        upper = (both.filter(F.col("root") > F.col("node")).join(lowest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = upper.groupBy("node").agg(F.min("root").alias("low"))
        lower = (upper.join(low, "node").filter(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        pairs = stored(lower.unionByName(low.withColumnRenamed("low", "root")).distinct(), "components")
        last, state = state, _state(pairs)
        if state == last:
            break
    return pairs

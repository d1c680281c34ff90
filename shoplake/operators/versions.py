"""Choosing one version per entity from a change log.

A change log holds one row per version of an entity. The newest version is the one
with the greatest change time; remaining ties go to the greatest load day and then to
the row that is greatest comparing the other columns in table order, nulls lowest.
That total order makes the choice independent of row order and of repeated rows.

The choice is a ``row_number`` window partitioned by the entity key and filtered to
rank 1, which Spark plans as a partial top-1 before the shuffle and a final top-1
after it (``WindowGroupLimit``): an entity with very many versions is reduced on the
map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal, ts_literal

_RANK = "__version_rank"


def tie_columns(df: DataFrame, key: str, leading: Sequence[str]) -> list[str]:
    """The leading columns, then every other non-key column in table order."""
    return [*leading, *[c for c in df.columns if c != key and c not in leading]]


def version_struct(df: DataFrame, key: str = "id",
                   leading: Sequence[str] = ("modified_date", "dt")) -> Column:
    """A struct whose ordering is the tie order (struct fields compare nulls lowest).

    ``max`` of it over a key picks the newest version and ``min`` the oldest, as a
    plain aggregate with partial aggregation.
    """
    return F.struct(*[F.col(c) for c in tie_columns(df, key, leading)])


def tie_order(df: DataFrame, key: str, leading: Sequence[str], newest: bool) -> list[Column]:
    """Sort keys: the leading columns, then every other column in table order."""
    names = tie_columns(df, key, leading)
    if newest:
        return [F.col(c).desc_nulls_last() for c in names]
    return [F.col(c).asc_nulls_first() for c in names]


def pick_version(df: DataFrame, key: str, leading: Sequence[str], newest: bool) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*tie_order(df, key, leading, newest))
    return (df.withColumn(_RANK, F.row_number().over(window))
            .where(F.col(_RANK) == 1)
            .drop(_RANK))


def latest_version(df: DataFrame, key: str = "id",
                   order_by: Sequence[str] = ("modified_date", "dt")) -> DataFrame:
    """The newest version of each ``key``: greatest ``order_by`` columns, then the rest."""
    return pick_version(df, key, list(order_by), newest=True)


def newest(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The newest version per id of stored and new rows.

    It is idempotent and order-free, so replays, late arrivals and any batch split give the
    same table.
    """
    return latest_version(rows if stored is None else stored.unionByName(rows))


def earliest_version(df: DataFrame, key: str = "id",
                     order_by: Sequence[str] = ("modified_date", "dt")) -> DataFrame:
    """The oldest version of each ``key``: smallest ``order_by`` columns, then the rest."""
    return pick_version(df, key, list(order_by), newest=False)


def as_of(df: DataFrame, moment, key: str = "id", time_col: str = "modified_date",
          order_by: Sequence[str] = ("modified_date", "dt")) -> DataFrame:
    """Each entity's newest version among versions changed at or before ``moment``."""
    return latest_version(df.where(F.col(time_col) <= ts_literal(moment)), key, order_by)


# How each change log picks its current version: (entity key, leading sort columns, newest?).
# Profit shares keep their original version: the first by order time.
CURRENT_RULE = {
    "customer_order_log": ("id", ("modified_date", "dt"), True),
    "order_item_log": ("id", ("modified_date", "dt"), True),
    "purchase_order_log": ("id", ("modified_date", "dt"), True),
    "purchase_item_log": ("id", ("modified_date", "dt"), True),
    "bonus_point_log": ("id", ("order_create_time", "modified_date", "dt"), False),
}


def current_state(df: DataFrame, table: str) -> DataFrame:
    key, leading, newest = CURRENT_RULE[table]
    return pick_version(df, key, list(leading), newest)


def compacted(df: DataFrame, table: str, keep_from) -> DataFrame:
    """A shorter change log that gives the same current state.

    Rows loaded since ``keep_from`` stay, each once; of the older ones only the version that counts
    for each entity stays.
    """
    kept = F.col("dt") >= date_literal(keep_from)
    return df.where(kept).distinct().unionByName(current_state(df.where(~kept), table))


def versions_per_window(df: DataFrame, windows: dict, key: str = "id",
                        order_by: Sequence[str] = ("modified_date", "dt"), newest: bool = True,
                        load_col: str = "dt", label: str = "window") -> DataFrame:
    """The version of each ``key`` chosen among rows loaded since each of several cutoffs.

    ``windows`` maps a label to a cutoff Column. Each row is repeated once per cutoff it
    is loaded after (a handful of labels), and one top-1 window partitioned by
    ``(key, label)`` picks every window's version in a single shuffle; the partial
    top-1 before the shuffle keeps at most one row per key and label per partition.
    """
    labels = F.array(*[F.when(F.col(load_col) >= cutoff, F.lit(name)) for name, cutoff in windows.items()])
    cutoffs = list(windows.values())
    earliest = F.least(*cutoffs) if len(cutoffs) > 1 else cutoffs[0]
    # A plain filter on the load day reaches the scan; the labels alone would not.
    tagged = df.where(F.col(load_col) >= earliest).withColumn(label, F.explode(F.filter(labels, lambda x: x.isNotNull())))
    names = tie_columns(df, key, list(order_by))
    order = [F.col(c).desc_nulls_last() if newest else F.col(c).asc_nulls_first() for c in names]
    window = Window.partitionBy(key, label).orderBy(*order)
    return (tagged.withColumn(_RANK, F.row_number().over(window))
            .where(F.col(_RANK) == 1).drop(_RANK))

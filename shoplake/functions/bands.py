"""Two-sided thresholds ("bands") whose bounds and comparators come from rule rows."""

from __future__ import annotations

import dataclasses
import decimal
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comparators a rule may use.
COMPARATORS = ("<", "<=", ">", ">=", "=", "!=", "<>")

_OPS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
}

# Swapping the sides of a comparison: a < x is x > a.
_MIRROR = {"<": ">", "<=": ">=", ">": "<", ">=": "<=", "=": "=", "!=": "!=", "<>": "<>"}


def mirror(op: str | None) -> str | None:
    return _MIRROR.get(op, op) if op is not None else None


def is_comparator(op: str | None) -> bool:
    return op in COMPARATORS


@dataclasses.dataclass(frozen=True)
class Band:
    """``metric lo_op lo AND metric hi_op hi``."""

    lo: decimal.Decimal
    lo_op: str
    hi: decimal.Decimal
    hi_op: str

    @classmethod
    def from_row(cls, value) -> "Band | None":
        if value is None:
            return None
        return cls(value["lo"], value["lo_op"], value["hi"], value["hi_op"])


def compare(left: Column, op: str, right) -> Column:
    if op not in _OPS:
        raise ValueError(f"unknown comparator {op!r}")
    return _OPS[op](left, right)


def _bound(value) -> Column:
    return F.lit(decimal.Decimal(value)).cast("decimal(18,4)")


def in_band(metric: Column, band: Band) -> Column:
    """True when both comparisons hold; a null metric fails."""
    test = compare(metric, band.lo_op, _bound(band.lo)) & compare(metric, band.hi_op, _bound(band.hi))
    return F.coalesce(test, F.lit(False))


def ratio_in_band(numerator: Column, denominator: Column, band: Band) -> Column:
    """Band test of ``numerator / denominator`` without rounding.

    ``n / d  op  b`` is evaluated as ``n  op  b * d`` for a positive ``d`` and with the
    comparator mirrored for a negative one, so SKUs sitting exactly on a band edge
    are judged exactly. A zero or null denominator fails, as a null ratio would.
    """
    num = numerator.cast("decimal(38,4)")
    den = denominator.cast("decimal(38,4)")

    def side(op, bound):
        scaled = _bound(bound) * den
        return (F.when(den > 0, compare(num, op, scaled))
                .when(den < 0, compare(num, mirror(op), scaled)))

    test = side(band.lo_op, band.lo) & side(band.hi_op, band.hi)
    return F.coalesce(test, F.lit(False))


def in_column_band(numerator: Column, denominator: Column, band: Column) -> Column:
    """As ratio_in_band, for a band that is data: a struct of lo, lo_op, hi and hi_op."""
    num, den = numerator.cast("decimal(38,4)"), denominator.cast("decimal(38,4)")

    def side(op: Column, bound: Column) -> Column:
        scaled = bound * den
        found = F.lit(False)
        for name in COMPARATORS:
            found = F.when(op == name, F.when(den > 0, compare(num, name, scaled))
                           .when(den < 0, compare(num, mirror(name), scaled))).otherwise(found)
        return found

    return F.coalesce(side(band["lo_op"], band["lo"]) & side(band["hi_op"], band["hi"]), F.lit(False))

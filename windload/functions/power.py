"""Power clamps and fallbacks for turbine limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: str | Column) -> Column:
    """NaN becomes null; other values, null included, are unchanged."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def is_missing(value: str | Column) -> Column:
    """True where a measure is null or NaN."""
    v = _col(value)
    return v.isNull() | F.isnan(v)


def clamp_power(power: str | Column, rated_kw: str | Column | float, floor: float = 0.0) -> Column:
    """Bound power to [floor, rated_kw] keeping the row.

    NaN becomes null first (NaN sorts above every number and would otherwise
    become the rating), null stays null, and clamping twice changes nothing.
    """
    p = nan_to_null(power)
    rated = _col(rated_kw) if not isinstance(rated_kw, (int, float)) else F.lit(float(rated_kw))
    return F.when(p < floor, F.lit(floor)).when(p > rated, rated).otherwise(p)


def zero_below(power: str | Column, wind: str | Column, cut_in: str | Column) -> Column:
    """Power becomes 0 where wind is below cut-in; null wind leaves power unchanged."""
    return F.when(_col(wind) < _col(cut_in), F.lit(0.0)).otherwise(_col(power))

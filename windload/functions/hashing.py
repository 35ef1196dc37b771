"""Reproducible row hashing for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_percent(*parts: Column | str) -> Column:
    """The first eight hex digits of md5 of the '|'-joined parts, as an unsigned
    integer modulo 100. It depends only on the row's key, never on partitioning."""
    text = F.concat_ws("|", *[F.col(p) if isinstance(p, str) else p for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(100))

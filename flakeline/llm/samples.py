"""Bounded samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def hashed_sample(rows: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """About ``size`` of the rows, the same ones on every run, chosen by a hash of ``keys``.

    Keys should tell rows apart, or equal rows are taken or left together. The expected number of
    rows does not grow with the table.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) < int(_STEPS * size / total))

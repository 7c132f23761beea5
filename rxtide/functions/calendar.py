"""Quarter index arithmetic: 0 is the first quarter of the epoch year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_YEAR = 2018


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_index(year="year", quarter="quarter", epoch: int = EPOCH_YEAR) -> Column:
    """``(year - epoch) * 4 + quarter - 1`` as INT."""
    return ((_col(year) - F.lit(epoch)) * 4 + _col(quarter) - 1).cast("int")


def date_quarter_index(date_col, epoch: int = EPOCH_YEAR) -> Column:
    """Quarter index of a DATE column."""
    d = _col(date_col)
    return ((F.year(d) - F.lit(epoch)) * 4 + F.quarter(d) - 1).cast("int")


def year_of_index(idx="quarter_idx", epoch: int = EPOCH_YEAR) -> Column:
    """Calendar year of a quarter index (floor division, so negative indices work)."""
    return (F.lit(epoch) + F.floor(_col(idx) / 4)).cast("int")


def quarter_of_index(idx="quarter_idx") -> Column:
    """Calendar quarter 1..4 of a quarter index."""
    return (F.pmod(_col(idx), F.lit(4)) + 1).cast("int")

"""Text keys: the normal forms under which dirty monitoring values are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Status and site names compare trimmed of outer spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def norm_lower(c: str | Column) -> Column:
    """Host names compare trimmed of outer spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def digits_to_hash(c: str | Column) -> Column:
    """Replace every maximal run of ASCII digits by ``#``."""
    return F.regexp_replace(_col(c), "[0-9]+", "#")

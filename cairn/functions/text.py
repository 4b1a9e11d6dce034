"""Name normalisation used to match tracks, waypoints and plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def strip_ws(c) -> Column:
    """Strip surrounding white space of any kind (spaces, tabs, newlines); case kept."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def name_key(c) -> Column:
    """Stripped and lower-cased name; null stays null."""
    return F.lower(strip_ws(c))


def name_key_nospace(c) -> Column:
    """Lower-cased name with all white space removed."""
    return F.lower(F.regexp_replace(_c(c), r"\s+", ""))

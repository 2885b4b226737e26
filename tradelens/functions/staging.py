"""Keeping costly per-row expressions evaluated once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pinned(c: Column) -> Column:
    """``c``, computed where it is projected and never re-derived by a filter.

    The optimizer moves a filter below the projection that defines its
    columns by substituting their defining expressions, once per reference.
    For the line parsers that means splitting a line many times over (and,
    through nested stages, exponentially many).  A projection holding a
    non-deterministic expression is never crossed by a filter, so the value
    is guarded by the task's partition id (always >= 0): later filters then
    read the computed column.  Filters on raw input columns belong before the
    parse, where they still reach the scan.
    """
    return F.when(F.spark_partition_id() >= 0, c)

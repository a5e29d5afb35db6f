"""Distinct-incident counting that stays cheap on skewed keys.

Counts are of distinct incident IDs, and a flag (arrest, domestic) counts an
ID once when any of its rows in the group has it.  Rather than several
COUNT(DISTINCT ...) aggregates (each one an Expand copy of the input), rows
are first reduced to one row per (group, ID) -- a map-side partial
aggregation hashed on the ID as well, so a hot group is spread over many
tasks -- and then counted per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_id_flags(df: DataFrame, keys: Sequence[str], flags: Mapping[str, Column], id_col: str = "ID") -> DataFrame:
    """One row per (keys..., ID) with each flag true when any row of that ID has it."""
    aggs = [F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name) for name, cond in flags.items()]
    if not aggs:
        return df.select(*keys, id_col).distinct()
    return df.groupBy(*keys, id_col).agg(*aggs)


def distinct_ids(df: DataFrame, keys: Sequence[str], flags: Mapping[str, Column] | None = None,
                 id_col: str = "ID", count_name: str = "incidents") -> DataFrame:
    """Per group: distinct non-null IDs, and for each flag the distinct IDs having it."""
    flags = dict(flags or {})
    per_id = per_id_flags(df, keys, flags, id_col)
    valid = F.col(id_col).isNotNull()
    aggs = [F.count(id_col).alias(count_name)]
    aggs += [F.coalesce(F.sum(F.when(valid, F.col(name))), F.lit(0)).cast("bigint").alias(name) for name in flags]
    return per_id.groupBy(*keys).agg(*aggs)


def share(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double (null when the denominator is 0)."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator))

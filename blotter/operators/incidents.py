"""The incident table's steps: bind, rename, join areas, derive, project.

Each step is a DataFrame -> DataFrame function, so a job is one lazy plan
composed with ``DataFrame.transform`` and optimised as a whole by Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import incident_day_text, lenient_int, location_label, strict_int
from blotter.schemas import (
    AREA_COLUMNS,
    AREA_INT_COLUMNS,
    INCIDENT_COLUMNS,
    INCIDENT_INT_COLUMNS,
    INCIDENT_RENAMES,
    LINEAGE_COLUMNS,
    OUTPUT_COLUMNS,
)


def _bind(df: DataFrame, names: Sequence[str], int_columns: set[str], lineage: Sequence[str]) -> DataFrame:
    data = [c for c in df.columns if c not in lineage]
    if len(data) != len(names):
        raise ValueError(f"expected {len(names)} data columns, found {len(data)}: {data}")
    cols = [F.col(c) for c in lineage if c in df.columns]
    for source, name in zip(data, names):
        value = F.col(f"`{source}`")
        cols.append((strict_int(value) if name in int_columns else value).alias(name))
    return df.select(*cols)


def bind_incident_columns(raw: DataFrame, lineage: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Bind the 30 text columns of raw incident rows to the fixed schema by position.

    Lineage columns (run_id, feed) are kept in front.  The integer column is
    decoded strictly, as the CSV reader decodes an IntegerType field.
    """
    return _bind(raw, INCIDENT_COLUMNS, INCIDENT_INT_COLUMNS, lineage)


def bind_area_columns(raw: DataFrame) -> DataFrame:
    """Bind the 10 text columns of the area lookup to the fixed schema by position."""
    return _bind(raw, AREA_COLUMNS, AREA_INT_COLUMNS, ())


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = INCIDENT_RENAMES) -> DataFrame:
    """Rename columns in place, keeping their order; absent names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def area_keys(areas: DataFrame) -> DataFrame:
    """The lookup reduced to its join key and name: (area_key, COMMUNITY), null keys dropped."""
    return (areas.select(lenient_int("AREA_NUMBA").alias("area_key"), "COMMUNITY")
            .filter(F.col("area_key").isNotNull()))


def join_areas(incidents: DataFrame, areas: DataFrame, how: str = "inner",
               broadcast: bool | None = None) -> DataFrame:
    """Attach COMMUNITY by ``community_area = lenient(AREA_NUMBA)``.

    Null and unknown keys drop out of an inner join; a lookup key held by two
    rows doubles its incidents.  With ``broadcast=None`` the planner chooses:
    the two-column lookup is far below the broadcast threshold, so the join
    is a broadcast hash join with no shuffle, and a lookup that outgrew the
    threshold would fall back to a sort-merge join.  ``True`` forces it.
    """
    keys = area_keys(areas)
    if broadcast:
        keys = F.broadcast(keys)
    return incidents.join(keys, incidents["community_area"] == keys["area_key"], how)


def derive_columns(df: DataFrame) -> DataFrame:
    """Replace Location with 'lat,lon' (missing side 'None') and Date with its unpadded day."""
    return df.withColumns({
        "Location": location_label("Latitude", "Longitude"),
        "Date": incident_day_text("Date"),
    })


def project_output(df: DataFrame, columns: Sequence[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Keep the published columns in their published order."""
    return df.select(*[F.col(f"`{c}`") for c in columns])

"""CSV scans with fixed schemas, bound by position.

The header, when present, is skipped but never used to bind columns: a file
whose header orders columns differently is still read by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.schemas import AREA_SCHEMA, INCIDENT_SCHEMA

# Reader options: malformed values become null and their row is kept,
# doubled quotes inside quoted fields are honoured.
CSV_OPTIONS = {"mode": "PERMISSIVE", "header": True, "escape": '"'}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, **options) -> DataFrame:
    """Scan CSV files with ``schema`` applied by position.

    Typed fields (IntegerType) are decoded strictly: a bad value becomes null
    and the rest of its row is kept.  Short records are padded with nulls and
    extra fields dropped.  Pass ``header=False`` for headerless files and
    ``multiLine=True`` for quoted line breaks (which stops file splitting).
    """
    opts = {**CSV_OPTIONS, **options}
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).options(**opts).csv(paths)


def read_incidents(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """Incident CSV files read with the fixed 30-column schema."""
    return read_csv(spark, path, INCIDENT_SCHEMA, **options)


def read_areas(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """Area lookup CSV files read with the fixed 10-column schema; geometry stays text."""
    return read_csv(spark, path, AREA_SCHEMA, **options)


def union_feeds(spark: SparkSession, paths: Sequence[str], schema: T.StructType = INCIDENT_SCHEMA,
                **options) -> DataFrame:
    """All feeds in one multi-path scan: UNION ALL by position, repeats kept."""
    return read_csv(spark, list(paths), schema, **options)

"""Stored tables, written with Spark's own file and catalog writers.

Two kinds are kept:

* **Keyed folders** hold Parquet files partitioned by a key, such as the raw
  zone with a partition for each feed.  Writing replaces the partitions of the
  given keys and leaves the others alone (dynamic partition overwrite); a write
  that fails leaves all of them as they were.
* **Published tables** are catalog names.  New rows go to a new stored table
  first, and the name, a view, is then switched to it: readers see the old rows
  or the new ones, never a part of either.  A table may be published feed by
  feed; the view then joins the feeds' latest stored rows and notes, as table
  properties, where each feed's rows came from.

Superseded stored tables stay until a retention job drops them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Prefix of the view properties that name a part's stored table and source.
PART = "part."


def compact(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Rows unchanged, in as many output partitions as their size asks for, or in ``num_files``.

    By default Spark measures the rows while it shuffles them and forms
    partitions of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: a small
    table becomes one file, a large one many, and skewed partitions are split.
    """
    return df.hint("rebalance") if num_files is None else df.repartition(num_files)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (), **options) -> None:
    """Write ``df`` to a new location; fails if it already exists."""
    df.write.format(fmt).mode("errorifexists").options(**options).save(path, partitionBy=list(partition_by) or None)


def replace_parts(df: DataFrame, path: str, by: str, keys: Iterable) -> dict:
    """Replace the partitions ``by`` = each of ``keys`` of a keyed folder with the rows of ``df``; returns rows per key.

    ``keys`` are few (feeds, or one micro-batch).  A key without rows in ``df``
    ends up empty; rows with other keys are not written.
    """
    keys = list(keys)
    written = Observation()
    rows = df.filter(F.col(by).isin(keys)).observe(
        written, F.count(F.lit(1)).alias("rows"), *(F.count(F.when(F.col(by) == k, 1)).alias(f"key {k}") for k in keys))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    counts = {k: written.get[f"key {k}"] for k in keys}
    for key in (k for k, n in counts.items() if not n):
        df.sparkSession.createDataFrame([], df.drop(by).schema).write.mode("overwrite").parquet(f"{path}/{by}={key}")
    return counts


def land_raw(df: DataFrame, root: str, dataset: str, feeds: Iterable[int]) -> dict:
    """Land rows in the raw zone ``<root>/<dataset>``, replacing only ``feeds``; returns rows per feed.

    Values are written unchanged: text stays text, no trimming.  A listed feed
    without rows is emptied.
    """
    return replace_parts(df, f"{root.rstrip('/')}/{dataset}", "feed", feeds)


def read_raw(spark: SparkSession, root: str, dataset: str, feeds: Sequence[int] | None = None) -> DataFrame:
    """Rows of the raw zone ``<root>/<dataset>``, of all feeds that were ever landed or only of ``feeds``."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{dataset}")
    return rows if feeds is None else rows.filter(F.col("feed").isin(list(feeds)))


def _store(df: DataFrame, table: str, fmt: str, options: dict, partition_by: Sequence[str] = ()) -> str:
    """``df`` as a new catalog table beside ``table``; returns its name."""
    stored = f"{table}_{uuid.uuid4().hex}"
    if "path" in options:  # each table has a folder of its own below a given location
        options = {**options, "path": f"{options['path']}/{stored}"}
    df.write.format(fmt).options(**options).mode("errorifexists").saveAsTable(stored, partitionBy=list(partition_by) or None)
    return stored


def publish_table(df: DataFrame, table: str, fmt: str = "parquet", num_files: int | None = None, **options) -> None:
    """Make ``df`` what the catalog name ``table`` shows, in place of anything published there before.

    ``fmt`` may be any connector's format.  A failed write leaves the previous
    rows readable and complete, and readers that began earlier finish on the
    rows they began with.
    """
    stored = _store(compact(df, num_files), table, fmt, options)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {stored}")


def published_sources(spark: SparkSession, table: str) -> dict[str, str]:
    """For each part of a table published in parts, the source noted with it; empty if there is no such table."""
    return {key: source for key, (_, source) in _parts(spark, table).items()}


def _parts(spark: SparkSession, table: str) -> dict[str, list[str]]:
    if not spark.catalog.tableExists(table):
        return {}
    return {r.key.removeprefix(PART): json.loads(r.value)
            for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key.startswith(PART)}


def publish_parts(df: DataFrame, table: str, by: str, sources: Mapping[int, str]) -> None:
    """Replace the parts ``by`` = each key of ``sources`` of a published table, keeping its other parts untouched.

    All new parts are written in one job and appear at once.  ``sources`` notes
    for each key where its rows came from (``published_sources``); a key without
    rows in ``df`` becomes empty.
    """
    spark = df.sparkSession
    stored = _store(df.filter(F.col(by).isin(list(sources))), table, "parquet", {}, [by])
    parts = _parts(spark, table) | {str(key): [stored, source] for key, source in sources.items()}
    columns = ", ".join(f"`{c}`" for c in df.columns)
    held: dict[str, list[str]] = {}
    for key, (name, _) in sorted(parts.items()):
        held.setdefault(name, []).append(key)
    selects = [f"SELECT {columns} FROM {name} WHERE `{by}` IN ({', '.join(keys)})"
               for name, keys in (held or {stored: ["null"]}).items()]
    notes = ", ".join(["'parted.by' = '" + by + "'", *(f"'{PART}{key}' = '{json.dumps(part)}'" for key, part in parts.items())])
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({notes}) AS {' UNION ALL '.join(selects)}")

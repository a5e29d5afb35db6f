"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation of every text.  The folder is the one ``spark.checkpoint.dir``
names, so the cluster's own clean-up applies to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(df: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns of a document table, so extra columns can't clash with derived ones."""
    return df.select(*(df[name] for name in columns))

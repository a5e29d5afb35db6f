"""Exact per-group row numbers and medians whose work is spread over many tasks.

A window partitioned by a group sends the whole group to one task; with a
handful of feeds, or one type holding a third of all rows, that is a few
tasks doing all the work.  The operators here sort by range instead, so a
large group spans many partitions, and combine small per-partition or
per-bucket counts to get exact ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import id_order_key


def global_row_number(df: DataFrame, group: str, order: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Row number 1..n within each ``group`` value in ``order``, computed without a per-group window.

    Rows are range-partitioned on (group, order) and sorted within partitions;
    each partition's position of a row comes from monotonically_increasing_id
    (partition id in the upper bits, record number in the lower 33 bits).
    Per-(partition, group) counts -- a table of partitions x groups -- give
    each partition's offset.  Range bounds come from sampling, so the tagged
    rows are checkpointed to the shared checkpoint folder before both uses:
    offsets and positions then describe the same partitions, also after an
    executor is lost.  Rows equal in every order column are interchangeable.
    ``keep`` limits the columns carried past the sort (and written to the
    checkpoint) to those the caller needs; by default all are kept.
    """
    keys = [F.col(group)] + list(order)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = (df.repartitionByRange(int(n), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    if keep is not None:
        placed = placed.select(*dict.fromkeys([group, *keep, "_pid", "_pos"]))
    placed = placed.checkpoint(eager=True)
    stats = placed.groupBy("_pid", group).agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = placed.join(F.broadcast(offsets.select("_pid", group, "_before", "_first")), ["_pid", group])
    return (joined.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_before", "_first"))


def id_starts(rows: DataFrame, group: str, name: str, ids_per_range: int = 1 << 16) -> DataFrame:
    """(group, id, n, before): how many rows each incident ID has, and how many rows of its group come before it.

    IDs are in order as 64-bit integers, then other text by text.  Rows are counted for each ID, and IDs for ranges
    of ``ids_per_range`` integers; a range starts where the counts of the ranges before it end.  So only the IDs of
    one range are ever put in order together, and no row is sorted.  IDs that aren't integers share a range with
    those of the same first three characters.
    """
    key = id_order_key(name)
    ids = (rows.groupBy(group, name).agg(F.count("*").alias("n"))
           .withColumn("_range", F.struct(key["not_int"].alias("text"), F.floor(key["n"] / ids_per_range).alias("at"),
                                          F.when(key["not_int"], F.substring(name, 1, 3)).alias("head"))))
    ranges = ids.groupBy(group, "_range").agg(F.sum("n").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")
    starts = ranges.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), earlier.alias("_start"))
    inside = F.sum("n").over(Window.partitionBy(group, "_range").orderBy(key["not_int"], key["n"], name)) - F.col("n")
    return (ids.withColumn("_inside", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & F.col("_range").eqNullSafe(F.col("_of")))
            .select(group, name, "n", (F.col("_start") + F.col("_inside")).alias("before")))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; right-side key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{c}" for c in keys])


def exact_lower_median(df: DataFrame, keys: Sequence[str], value: str, bucket_width: int = 3600) -> DataFrame:
    """Per group: row count, lower median (position ceil(n/2)) and maximum of an integer ``value``.

    Two passes over counts, never over a sorted group: (1) counts per
    (group, value // bucket_width) locate the bucket holding the median and
    the rank inside it; (2) counts per distinct value inside only that bucket
    give the exact value.  Work per task is bounded by the number of buckets
    and by the distinct values in one bucket, however large the group is.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    rows = rows.withColumn("_b", F.floor(F.col("_v") / bucket_width).cast("bigint"))
    buckets = rows.groupBy(*keys, "_b").agg(F.count("*").alias("_n"), F.max("_v").alias("_top"))
    order = Window.partitionBy(*keys).orderBy("_b")
    total = Window.partitionBy(*keys)
    located = (buckets
               .withColumn("_cum", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("rows", F.sum("_n").over(total))
               .withColumn("maximum", F.max("_top").over(total))
               .withColumn("_k", F.ceil(F.col("rows") / 2).cast("bigint"))
               .filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
               .select(*keys, "_b", "rows", "maximum", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_r")))
    inside = (join_null_safe(rows, located.select(*keys, "_b"), [*keys, "_b"], "left_semi")
              .groupBy(*keys, "_v").agg(F.count("*").alias("_n")))
    vorder = Window.partitionBy(*keys).orderBy("_v")
    picked = (join_null_safe(inside, located.drop("_b"), keys)
              .withColumn("_cum", F.sum("_n").over(vorder.rowsBetween(Window.unboundedPreceding, 0)))
              .filter((F.col("_cum") - F.col("_n") < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
              .select(*keys, "rows", F.col("_v").alias("median"), "maximum"))
    return picked

"""Download attempts: which ones count and which one is each feed's current download.

The run log holds one row per attempt (feeds x run days x retries), so it is
small metadata: the attempts that count are resolved first, and their ids are a
filter on the scan of the incident rows, which never shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "success"


def success_attempts(runs: DataFrame) -> DataFrame:
    """Attempts that finished with status success."""
    return runs.filter(F.col("status") == SUCCESS)


def attempt_order(runs: DataFrame) -> DataFrame:
    """Success attempts numbered per feed by run_day then attempt (seq 1 is the oldest)."""
    w = Window.partitionBy("feed").orderBy("run_day", "attempt", "run_id")
    return success_attempts(runs).withColumn("seq", F.row_number().over(w))


def current_attempts(runs: DataFrame) -> DataFrame:
    """Each feed's current download: its success attempt with the latest run_day, then attempt."""
    w = Window.partitionBy("feed").orderBy(F.desc("run_day"), F.desc("attempt"), F.desc("run_id"))
    return (success_attempts(runs)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def attempts_in_force(runs: DataFrame) -> DataFrame:
    """Attempts that were a feed's current download at the end of their run day, with ``replaced_on``.

    That is the run day of the attempt that took their place; it is null for the current download.
    """
    last = Window.partitionBy("feed", "run_day").orderBy(F.desc("attempt"), F.desc("run_id"))
    kept = success_attempts(runs).withColumn("_rank", F.row_number().over(last)).filter("_rank = 1").drop("_rank")
    return kept.withColumn("replaced_on", F.lead("run_day").over(Window.partitionBy("feed").orderBy("run_day")))


def rows_of(feed_rows: DataFrame, attempts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows delivered by the given attempts, optionally tagged with attempt columns.

    The attempts' ids are looked up at once and filter the scan, so files and
    row groups of other attempts are skipped.
    """
    feed_rows = feed_rows.filter(F.col("run_id").isin([r.run_id for r in attempts.select("run_id").distinct().collect()]))
    if not keep:
        return feed_rows
    tags = attempts.select("run_id", *keep)
    return feed_rows.join(F.broadcast(tags), "run_id", "inner")


def current_rows(feed_rows: DataFrame, runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every feed's current download."""
    return rows_of(feed_rows, current_attempts(runs), keep)


def success_rows(feed_rows: DataFrame, runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every attempt with status success."""
    return rows_of(feed_rows, success_attempts(runs), keep)

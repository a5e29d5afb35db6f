"""Merged table and history, kept download by download, equal what one batch job computes over all of them."""

import uuid

import oracle
import pytest
from pyspark.sql import functions as F

from blotter.plans import history, ledger
from blotter.sources import tables

ROOT = oracle.data_root("sf0.001")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def stored(spark):
    feed_rows, runs = tables.incident_feed(spark, ROOT), tables.feed_runs(spark, ROOT)
    days = sorted(r.run_day for r in runs.select("run_day").distinct().collect())
    return feed_rows, runs, runs.filter(F.col("run_day") <= days[2])


def test_merge_equals_the_batch_job_also_after_a_stop(spark, stored):
    feed_rows, runs, early = stored
    table = f"merged_{uuid.uuid4().hex}"
    successes = runs.filter("status = 'success' and feed < 5").count()
    first = ledger.merge_downloads(feed_rows, early.filter("feed < 5"), table)
    ids = {(r.feed, r.ID) for r in ledger.merged_incidents(spark, table).collect()}
    current = history.current_rows(feed_rows, early).select("feed", "id").distinct().collect()
    assert ids == {(r.feed, r.id) for r in current}  # missing keys are deleted with each download
    assert first + ledger.merge_downloads(feed_rows, runs.filter("feed < 5"), table) == successes
    merged = _sorted(ledger.merged_incidents(spark, table))
    assert merged == _sorted(history.merge_current_incidents(spark, ROOT))
    assert ledger.merge_downloads(feed_rows, runs.filter("feed < 5"), table) == 0
    assert _sorted(ledger.merged_incidents(spark, table)) == merged


def test_history_equals_the_batch_job_and_never_changes_earlier_partitions(spark, stored, scratch):
    feed_rows, runs, early = stored
    folder, runs, early = f"{scratch}/history", runs.filter("feed < 5"), early.filter("feed < 5")
    first = ledger.record_history(feed_rows, early, folder)
    files = set(spark.read.parquet(folder).inputFiles())
    assert first + ledger.record_history(feed_rows, runs, folder) == runs.filter("status = 'success'").count()
    assert files < set(spark.read.parquet(folder).inputFiles())
    whole = _sorted(ledger.history_view(spark, runs, folder))
    assert whole == _sorted(history.incident_history_scd2(spark, ROOT))
    assert ledger.record_history(feed_rows, runs, folder) == 0

"""Structured Streaming jobs over arriving download rows.

Input is a stream of raw incident rows (run_id, feed and the 30 text
columns), attempt after attempt.  The run
log and the area lookup are static tables joined to each micro-batch.
Every job keeps its progress in its streaming checkpoint and writes each
micro-batch to a partition of its own: a batch that runs again after a restart
replaces what it wrote before, so no attempt is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import parse_us_time
from blotter.operators.incidents import derive_columns, project_output
from blotter.plans.incident_table import kept_rows
from blotter.plans.refresh import with_feed
from blotter.plans.validation import with_reasons
from blotter.schemas import RAW_INCIDENT_COLUMNS
from blotter.sinks.tables import publish_parts, published_sources, replace_parts


def counted(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Arriving rows of success attempts, tagged with run_day, attempt and started_at (stream-static join)."""
    ok = runs.filter(F.col("status") == "success").select("run_id", "run_day", "attempt", "started_at")
    return arrivals.join(F.broadcast(ok), "run_id")


def publish_latest(staged: str, runs: DataFrame, areas: DataFrame, table: str, where: str = "true") -> None:
    """Let ``table`` show, for each feed, the staged rows of its latest success attempt that has arrived.

    Order is by run_day, then attempt.  Each feed's part of the published table notes its attempt and the
    micro-batches it came in, so only feeds with something newer are built again, and all change at once.
    """
    spark = runs.sparkSession
    held = published_sources(spark, table)
    known = {a.run_id: (a.run_day, a.attempt, a.run_id, a.feed) for a in runs.filter(F.col("status") == "success").collect()}
    shown = {int(feed): known.get(int(source.split(":")[0])) for feed, source in held.items()}
    open_runs = [run for run, a in known.items() if shown.get(a[3]) is None or a >= shown[a[3]]]
    arrived = spark.read.parquet(staged).filter(F.col("run_id").isin(open_runs))
    batches: dict[int, list[int]] = {}
    for row in arrived.select("run_id", "batch").distinct().collect():
        batches.setdefault(row.run_id, []).append(row.batch)
    latest = {known[run][3]: run for run in sorted(batches, key=known.get)}
    sources = {feed: f"{run}:{','.join(map(str, sorted(batches[run])))}" for feed, run in latest.items()}
    newer = {feed: source for feed, source in sources.items() if held.get(str(feed)) != source}
    if newer or not held:
        rows = arrived.filter(F.col("run_id").isin([latest[f] for f in newer])).filter(where)
        publish_parts(with_feed(rows.select("run_id", "feed", *RAW_INCIDENT_COLUMNS), areas), table, "feed", newer)


def incident_table_stream(arrivals: DataFrame, runs: DataFrame, areas: DataFrame, staged: str, table: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the incident table published under the name ``table`` current as attempts arrive.

    Arriving rows are staged in the folder ``staged``, so an attempt may arrive over several micro-batches and may
    be marked success after its rows came.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, staged, batch_id)
        publish_latest(staged, runs, areas, table)

    return _start(arrivals.writeStream.foreachBatch(apply), checkpoint, trigger)


def latest_versions_stream(arrivals: DataFrame, runs: DataFrame, target: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Maintain one latest version per incident ID in streaming state.

    The state is a streaming aggregation, max over (run_day, attempt, feed,
    parsed updated_on, 30 columns), checkpointed with the query.  Each batch's
    changed IDs are written as their own folder of ``target``; the current
    table is the last written version of each ID (``read_latest_versions``).
    """
    rows = counted(arrivals, runs)
    order = F.struct("run_day", "attempt", "feed", parse_us_time("updated_on").alias("_upd"),
                     *RAW_INCIDENT_COLUMNS, "run_id")
    state = rows.groupBy("id").agg(F.max(order).alias("_v")).select("_v.*")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return _start(state.writeStream.outputMode("update").foreachBatch(apply), checkpoint, trigger)


def read_batches(spark, target: str) -> DataFrame:
    """All rows written by a per-batch sink, with their ``batch`` number."""
    return spark.read.parquet(target)


def read_last_batch(spark, target: str) -> DataFrame:
    """What the last micro-batch wrote, for sinks whose batches hold the complete result."""
    batches = read_batches(spark, target)
    return batches.filter(F.col("batch") == batches.agg(F.max("batch")).first()[0]).drop("batch")


def read_latest_versions(spark, target: str) -> DataFrame:
    """Current latest version per ID from the batches a ``latest_versions_stream`` wrote.

    The last batch that changed an ID holds its latest version; a max over
    (batch, row) per ID is a partial aggregation, not a sort of each ID.
    """
    updates = read_batches(spark, target)
    cols = [c for c in updates.columns if c != "batch"]
    return (updates.groupBy("id").agg(F.max(F.struct("batch", *[c for c in cols if c != "id"])).alias("_v"))
            .select("id", *[f"_v.{c}" for c in cols if c != "id"]))


def area_day_counts_stream(arrivals: DataFrame, runs: DataFrame, areas: DataFrame, target: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct IDs ever seen per (COMMUNITY, Date) over every counted row.

    Streaming de-duplication of (COMMUNITY, Date, ID) keeps each pair once in
    state, and a count over the de-duplicated stream gives distinct IDs; no
    row is dropped for being late.  Each batch holds the complete counts (``read_last_batch``).
    """
    rows = counted(arrivals, runs).select("run_id", "feed", *RAW_INCIDENT_COLUMNS)
    published = project_output(kept_rows(rows, areas).transform(derive_columns))
    counts = (published.dropDuplicates(["COMMUNITY", "Date", "ID"])
              .groupBy("COMMUNITY", "Date").agg(F.count("*").alias("incidents")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(apply), checkpoint, trigger)


def quarantine_stream(arrivals: DataFrame, runs: DataFrame, areas: DataFrame, staged: str, table: str,
                      quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Split counted rows: bad ones go to the folder ``quarantine`` with their reasons, the others on to ``table``.

    The quarantine keeps the bad rows of every counted attempt.  The incident table shows the good rows of each
    feed's latest one, also if that attempt has none.
    """
    checked = with_reasons(counted(arrivals, runs).select("run_id", "feed", *RAW_INCIDENT_COLUMNS), areas)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, staged, batch_id)
        bad = batch.sparkSession.read.parquet(staged).filter(F.col("batch") == batch_id).filter(F.size("reasons") > 0)
        _write_batch(bad.select("feed", "run_id", F.col("id").alias("ID"), F.col("community_area").alias("community_area_text"),
                                F.col("date").alias("date_text"), "reasons"), quarantine, batch_id)
        publish_latest(staged, runs, areas, table, "size(reasons) = 0")

    return _start(checked.writeStream.foreachBatch(apply), checkpoint, trigger)


def late_drop_counts_stream(arrivals: DataFrame, runs: DataFrame, areas: DataFrame, target: str,
                            checkpoint: str, lateness: str = "30 days",
                            trigger: dict | None = None) -> StreamingQuery:
    """Daily counts per area over event time, dropping rows later than ``lateness`` behind the watermark.

    Windows are emitted once final (append mode) as rows and approximate
    distinct IDs; the watermark bounds the state kept for open windows.
    """
    rows = counted(arrivals, runs).select("run_id", "feed", *RAW_INCIDENT_COLUMNS)
    kept = kept_rows(rows, areas).withColumn("event_time", parse_us_time("Date").cast("timestamp"))
    counts = (kept.filter(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day").alias("w"), "COMMUNITY")
              .agg(F.count("*").alias("rows"), F.approx_count_distinct("ID").alias("approx_ids")))
    out = counts.select(F.to_date(F.col("w.start")).alias("day"), "COMMUNITY", "rows", "approx_ids")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, batch_id)

    return _start(out.writeStream.outputMode("append").foreachBatch(apply), checkpoint, trigger)


def _write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Make one micro-batch's rows the partition ``batch=<id>`` of ``target``, in place of an earlier try of the same batch."""
    replace_parts(df.withColumn("batch", F.lit(batch_id).cast("bigint")), target, "batch", [batch_id])


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()

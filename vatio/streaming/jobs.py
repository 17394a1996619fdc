"""The streaming jobs. Each ``run_*`` function starts a stream over what is
available, waits for it and leaves its results in change-log tables below
``folder``; the ``streaming_*`` functions run one into a fresh folder below
the shared folder and return the resulting table.

Running ``run_*`` again with the same folder resumes from the checkpoint:
already processed input is not read again and committed batches are not
written again.

What a stream must remember of earlier messages lies in typed tables
partitioned by day. A micro-batch reads back only the days it touches, so
messages may come late by any time and nothing has to expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio import schemas
from vatio.functions.time import day_start, hour_of
from vatio.operators import joins, totals
from vatio.operators.portfolio import filter_portfolio
from vatio.plans import inputs, report
from vatio.schemas import END_DAY, MAIN_PORTFOLIO, START_DAY
from vatio.session import computed_once, run_dir
from vatio.sources import dispatch, prices, tables, workbooks
from vatio.streaming.changelog import Changelog, run_available


def _counted(messages: DataFrame) -> DataFrame:
    """The message that counts for every plant, unit and hour of a micro-batch."""
    return dispatch.latest_per_hour(messages).withColumn("day", F.to_date("hour"))


def _commitments(path: str, by_day: bool = True) -> Changelog:
    return Changelog(path, schemas.COMMITMENTS, ["plant", "unit", "hour"], ["received_at", "msg_offset"], by_day=by_day)


def _summarise_days(stream: DataFrame, checkpoint: str, prepare: Callable[[DataFrame], DataFrame], entries: Changelog,
                    summarise: Callable[[DataFrame], DataFrame], results: Changelog) -> None:
    """Add each micro-batch to ``entries`` and write the summaries of the days it touches anew."""

    def write(batch: DataFrame, batch_id: int):
        entries.write(prepare(batch), batch_id)
        touched = entries.days(batch.sparkSession, batch_id)
        results.write(summarise(entries.read(batch.sparkSession, touched, batch_id + 1)), batch_id)

    run_available(stream, write, checkpoint)


# -- commitment totals ------------------------------------------------------

TOTALS = "plant string, day date, commitment_kwh double, messages bigint"


def _totals(folder: str) -> Changelog:
    return Changelog(f"{folder}/totals", TOTALS, ["plant", "day"])


def run_commitment_totals(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None,
                          accept_hours_after_day: int = 48) -> None:
    """Plant-day totals from the dispatch stream, accepting messages up to 48 h after their day ends."""
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)
    limit = F.timestamp_add("HOUR", F.lit(24 + accept_hours_after_day), day_start(F.to_date("hour")))

    def accepted(batch: DataFrame) -> DataFrame:
        return _counted(dispatch.usable_messages(batch).where(F.col("received_at") < limit))

    _summarise_days(stream, f"{folder}/checkpoint", accepted, _commitments(f"{folder}/commitments"),
                    totals.commitment_totals, _totals(folder))


def read_commitment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(folder).read(spark)


def streaming_commitment_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Plant-day commitment totals maintained from the dispatch log read as a stream."""
    folder = folder or run_dir(spark, "stream_commitment_totals")
    run_commitment_totals(spark, root, folder)
    return read_commitment_totals(spark, folder)


# -- clean commitments ------------------------------------------------------

def run_commitment_dedup(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None) -> None:
    """Stream the dispatch log into the clean commitments table and the quarantine of rejected messages."""
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)
    clean = _commitments(f"{folder}/commitments", by_day=False)
    rejected = Changelog(f"{folder}/rejected", "msg_offset bigint, reason string", ["msg_offset"])

    def write(batch: DataFrame, batch_id: int):
        clean.write(_counted(dispatch.usable_messages(batch)), batch_id)
        rejected.write(dispatch.rejected_messages(batch), batch_id)

    run_available(stream, write, f"{folder}/checkpoint")


def read_clean_commitments(spark: SparkSession, folder: str) -> DataFrame:
    return _commitments(f"{folder}/commitments", by_day=False).read(spark)


def streaming_commitment_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The clean commitments table after streaming the whole dispatch log."""
    folder = folder or run_dir(spark, "stream_commitment_dedup")
    run_commitment_dedup(spark, root, folder)
    return read_clean_commitments(spark, folder)


# -- late arrivals and arrival windows --------------------------------------

def _arrivals(path: str) -> Changelog:
    """Messages by offset: copies of one message count once, however late they come."""
    return Changelog(path, "msg_offset bigint, received_at timestamp_ntz, hour timestamp_ntz, plant string, kwh double, "
                           "day date", ["msg_offset"], by_day=True)


def _late(folder: str) -> Changelog:
    return Changelog(f"{folder}/late", "day date, messages bigint, late bigint, very_late bigint, max_delay_hours double", ["day"])


def run_late_arrivals(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None) -> None:
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)

    def for_an_hour(batch: DataFrame) -> DataFrame:
        return dispatch.parse_messages(batch).where(F.col("hour").isNotNull()).withColumn("day", F.to_date("hour"))

    def delays(messages: DataFrame) -> DataFrame:
        start = day_start("day")
        delay = F.timestamp_diff("MICROSECOND", F.col("hour"), F.col("received_at")) / F.lit(3.6e9)
        return messages.groupBy("day").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("received_at") >= start).alias("late"),
            F.count_if(F.col("received_at") >= F.timestamp_add("DAY", F.lit(1), start)).alias("very_late"),
            F.max(delay).alias("max_delay_hours"),
        )

    _summarise_days(stream, f"{folder}/checkpoint", for_an_hour, _arrivals(f"{folder}/messages"), delays, _late(folder))


def streaming_late_arrivals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per day, how many commitment messages arrived after the day had begun."""
    folder = folder or run_dir(spark, "stream_late_arrivals")
    run_late_arrivals(spark, root, folder)
    return _late(folder).read(spark)


def _windows(folder: str) -> Changelog:
    return Changelog(f"{folder}/windows", "window_start timestamp_ntz, messages bigint, plants bigint, kwh double",
                     ["window_start"])


def run_arrival_windows(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None) -> None:
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)

    def received(batch: DataFrame) -> DataFrame:
        return dispatch.parse_messages(batch).where(F.col("received_at").isNotNull()).withColumn(
            "day", F.to_date("received_at"))

    def volumes(messages: DataFrame) -> DataFrame:
        return messages.groupBy(hour_of("received_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_distinct("plant").alias("plants"),
            F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"))

    _summarise_days(stream, f"{folder}/checkpoint", received, _arrivals(f"{folder}/messages"), volumes, _windows(folder))


def streaming_arrival_windows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Arrival volume of commitment messages per one-hour window of receive time."""
    folder = folder or run_dir(spark, "stream_arrival_windows")
    run_arrival_windows(spark, root, folder)
    return _windows(folder).read(spark)


# -- shortfall alerts ---------------------------------------------------------

def _alerts(folder: str) -> Changelog:
    return Changelog(f"{folder}/alerts", "plant string, day date, alert_offset bigint, committed_kwh double, "
                                         "capacity_kwh double", ["plant", "day"])


def first_shortfalls(before: DataFrame, messages: DataFrame, capacity: DataFrame) -> DataFrame:
    """The message after which each plant-day's running commitment first exceeds its capacity.

    ``before`` holds the commitments that counted so far. Messages take effect
    in the order of their offset; one replaces an earlier one of the same
    plant, unit and hour unless it was received before it.
    """
    columns = ["plant", "unit", "hour", "kwh", "received_at", "msg_offset"]
    order = ["is_new", "msg_offset"]
    slot = Window.partitionBy("plant", "unit", "hour").orderBy(*order)
    newest = F.max("received_at").over(slot.rowsBetween(Window.unboundedPreceding, -1))
    steps = (
        before.select(*columns, F.lit(False).alias("is_new"))
        .unionByName(messages.select(*columns, F.lit(True).alias("is_new")))
        .withColumn("_newest", newest)
        .where(F.col("_newest").isNull() | (F.col("received_at") >= F.col("_newest")))
        .withColumn("kwh", F.coalesce("kwh", F.lit(0.0)))
        .select("plant", F.to_date("hour").alias("day"), *order,
                (F.col("kwh") - F.coalesce(F.lag("kwh").over(slot), F.lit(0.0))).alias("change"))
    )
    so_far = Window.partitionBy("plant", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.withColumn("committed_kwh", F.sum("change").over(so_far)).join(capacity, ["plant", "day"])
    over = running.where(F.col("is_new") & (F.col("committed_kwh") > F.col("capacity_kwh")))
    first = over.groupBy("plant", "day").agg(
        F.min(F.struct(F.col("msg_offset").alias("alert_offset"), "committed_kwh", "capacity_kwh")).alias("first"))
    return first.select("plant", "day", "first.*")


def run_shortfall_alerts(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None) -> None:
    """Alert once per plant-day when its running commitment first exceeds declared capacity."""
    capacity = computed_once(totals.capacity_totals(inputs.readings(spark, root)).select("plant", "day", "capacity_kwh"))
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)
    counted, alerts = _commitments(f"{folder}/commitments"), _alerts(folder)

    def write(batch: DataFrame, batch_id: int):
        session, messages = batch.sparkSession, dispatch.usable_messages(batch)
        counted.write(_counted(messages), batch_id)
        before = counted.read(session, counted.days(session, batch_id), batch_id)
        raised = alerts.read(session, before=batch_id)
        alerts.write(first_shortfalls(before, messages, capacity).join(raised, ["plant", "day"], "left_anti"), batch_id)

    run_available(stream, write, f"{folder}/checkpoint")


def read_shortfall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _alerts(folder).read(spark)


def streaming_shortfall_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The first moment each plant-day's committed energy exceeded its declared capacity."""
    folder = folder or run_dir(spark, "stream_shortfall_alerts")
    run_shortfall_alerts(spark, root, folder)
    return read_shortfall_alerts(spark, folder)


# -- position updates ---------------------------------------------------------

def _report_table(path: str) -> Changelog:
    """Report rows by plant-day; a day with several prices has several rows, replaced together."""
    return Changelog(path, schemas.REPORT, ["plant", "day"], whole_groups=True)


def run_position_updates(spark: SparkSession, root: str, folder: str, portfolio=MAIN_PORTFOLIO,
                         start_day=START_DAY, end_day=END_DAY, max_files_per_trigger=None) -> None:
    """Keep report rows current per plant-day while commitment messages stream in."""
    readings, _, records, plants = report.report_inputs(spark, root, portfolio, None, start_day, end_day)
    capacity = computed_once(totals.capacity_totals(filter_portfolio(readings, plants)).select("plant", "day", "capacity_kwh"))
    lookup = computed_once(report.report_lookup(records, start_day, end_day))

    def rows(commitments: DataFrame, how: str) -> DataFrame:
        held = capacity.join(commitments.select("plant", "day"), ["plant", "day"], how)
        return report.valued(joins.match_commitments(held, commitments.select("plant", "day", "commitment_kwh")), lookup)

    none_yet = spark.createDataFrame([], TOTALS)
    _report_table(f"{folder}/base").write(rows(none_yet, "left_anti"), 0)
    stream = tables.stream_table(spark, root, "dispatch_records", max_files_per_trigger)
    _summarise_days(
        stream, f"{folder}/checkpoint",
        lambda batch: _counted(dispatch.usable_messages(batch, plants, start_day, end_day)),
        _commitments(f"{folder}/commitments"),
        lambda commitments: rows(totals.commitment_totals(commitments), "left_semi"),
        _report_table(f"{folder}/updates"))


def read_position_table(spark: SparkSession, folder: str) -> DataFrame:
    base, updates = (_report_table(f"{folder}/{name}").read(spark) for name in ("base", "updates"))
    return base.join(updates.select("plant", "day"), ["plant", "day"], "left_anti").unionByName(updates)


def streaming_position_updates(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The position report table kept current from the streamed dispatch log."""
    folder = folder or run_dir(spark, "stream_position_updates")
    run_position_updates(spark, root, folder)
    return read_position_table(spark, folder)


# -- price ingest -------------------------------------------------------------

STATUS = "response_id bigint, query_day date, fetched_at timestamp_ntz, http_status int, status string, records int"


def _price_tables(folder: str) -> tuple[Changelog, Changelog]:
    """Records of the newest response of each day, and that response; one without records empties its day."""
    newest = ["fetched_at", "response_id"]
    records = "fetched_at timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICE_RECORDS)
    return (Changelog(f"{folder}/records", records, ["query_day"], newest, whole_groups=True),
            Changelog(f"{folder}/counted", "query_day date, response_id bigint, fetched_at timestamp_ntz", ["query_day"], newest))


def run_price_ingest(spark: SparkSession, root: str, folder: str, dataset=schemas.PRICE_DATASET,
                     max_files_per_trigger=None) -> None:
    stream = tables.stream_table(spark, root, "market_responses", max_files_per_trigger)
    records, newest = _price_tables(folder)
    statuses = Changelog(f"{folder}/status", STATUS, ["response_id"])

    def write(batch: DataFrame, batch_id: int):
        statuses.write(prices.feed_status(batch, dataset), batch_id)
        counted = prices.counted_responses(batch, dataset).withColumnRenamed("query_start", "query_day")
        newest.write(counted, batch_id)
        records.write(prices.price_records(batch, dataset).join(
            counted.select("response_id", "fetched_at"), "response_id"), batch_id)

    run_available(stream, write, f"{folder}/checkpoint")


def read_price_table(spark: SparkSession, folder: str) -> DataFrame:
    records, newest = (table.read(spark) for table in _price_tables(folder))
    return records.join(newest.select("query_day", "response_id"), ["query_day", "response_id"], "left_semi").dropDuplicates(
        ["response_id", "rec_index"]).select(*schemas.PRICE_RECORDS.names)


def streaming_price_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The price table after ingesting the landed responses as a stream."""
    folder = folder or run_dir(spark, "stream_price_ingest")
    run_price_ingest(spark, root, folder)
    return read_price_table(spark, folder)


# -- workbook ingest ----------------------------------------------------------

def _uploads(folder: str) -> Changelog:
    """Rows of the newest readable upload of each name, and every upload that is no workbook.

    An upload has a row of its own beside its readings, so an empty workbook also replaces earlier ones.
    """
    return Changelog(f"{folder}/uploads", "file_name string, uploaded_at timestamp_ntz, file_id string, row_number int, "
                     "plant string, unit string, ts timestamp_ntz, day date, kwh double, outcome string, rejected_id string",
                     ["file_name", "rejected_id"], ["uploaded_at", "file_id"], whole_groups=True)


def run_workbook_ingest(spark: SparkSession, root: str, folder: str, max_files_per_trigger=None) -> None:
    stream = tables.stream_table(spark, root, "capacity_workbooks", max_files_per_trigger)
    uploads = _uploads(folder)

    def write(batch: DataFrame, batch_id: int):
        named = batch.select("file_id", "file_name", "uploaded_at").dropDuplicates(["file_id"])
        decoded = workbooks.upload_outcomes(batch).where(F.col("outcome") != workbooks.SUPERSEDED)
        uploads.write(decoded.join(named, "file_id").withColumns({
            "day": F.to_date("ts"),
            "rejected_id": F.when(F.col("outcome") == workbooks.REJECTED, F.col("file_id"))}), batch_id)

    run_available(stream, write, f"{folder}/checkpoint")


def read_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    readings = _uploads(folder).read(spark).where(F.col("outcome") == workbooks.READING)
    return readings.dropDuplicates(["file_id", "row_number"]).select(*schemas.CAPACITY_READINGS.names)


def streaming_workbook_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Capacity readings after decoding the uploads as a stream."""
    folder = folder or run_dir(spark, "stream_workbook_ingest")
    run_workbook_ingest(spark, root, folder)
    return read_readings_table(spark, folder)

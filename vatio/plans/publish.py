"""The whole daily job and the persistent report table.

* ``publish_report``: check the feeds, build the report, publish one named
  CSV file and return a receipt.
* ``run_stages``: the same job as reported stages that stop at the first
  failure.
* ``upsert_report``: merge a day range into a day-partitioned report table.
* ``backfill_report``: build the table day by day, resumable after a stop.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F, types as T

from vatio import schemas
from vatio.functions.time import day_start
from vatio.operators import prices as price_ops
from vatio.plans import inputs, report
from vatio.schemas import END_DAY, MAIN_PORTFOLIO, START_DAY
from vatio.session import computed_once, run_dir, shared_dir
from vatio.sinks import csv as csv_sink, files
from vatio.sinks.days import read_days, replace_days
from vatio.sources import prices, tables, workbooks

DAYS_AT_ONCE = 366  # a stopped backfill repeats the work on as many days at most

RECEIPT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("reason", T.StringType()),
])

STAGES = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _days(start_day, end_day) -> list[dt.date]:
    a, b = dt.date.fromisoformat(str(start_day)), dt.date.fromisoformat(str(end_day))
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def missing_price_days(spark: SparkSession, root: str, start_day, end_day) -> DataFrame:
    """Days of the range without a counted (usable, latest) price response."""
    from vatio.plans.prices import day_range

    counted = prices.counted_responses(
        price_ops.in_range(tables.market_responses(spark, root), "query_start", start_day, end_day)
    ).select(F.col("query_start").alias("day"))
    return day_range(start_day, end_day).join(counted, "day", "left_anti")


def has_commitments(spark: SparkSession, root: str, start_day, end_day) -> bool:
    return not inputs.commitments(spark, root, start_day=start_day, end_day=end_day).isEmpty()


def has_readable_workbook(spark: SparkSession, root: str) -> bool:
    status = workbooks.upload_status(tables.capacity_workbooks(spark, root))
    return not status.where(F.col("readable")).isEmpty()


def feed_check(spark: SparkSession, root: str, start_day, end_day) -> str | None:
    """Reason the feeds can't support a report for the range, or None when they can."""
    if not missing_price_days(spark, root, start_day, end_day).isEmpty():
        return "price_day_missing"
    if not has_commitments(spark, root, start_day, end_day):
        return "no_commitments"
    return None


def stage_file(spark: SparkSession, rep: DataFrame, directory: str) -> tuple[str, int]:
    """Write the report as one file in a new staging folder below ``directory``; the folder and the row count."""
    files.make_dirs(spark, directory)
    staging = f"{directory}/.staging-{uuid.uuid4().hex[:12]}"
    obs = Observation("published")
    try:
        csv_sink.write_report_csv(rep.observe(obs, F.count(F.lit(1)).alias("rows")), staging)
    except Exception:
        files.remove_own(spark, staging)
        raise
    return staging, int(obs.get["rows"])


def publish_file(spark: SparkSession, staging: str, directory: str, name: str) -> None:
    """Move the staged file over ``directory/name``: readers see the previous file or the new one."""
    try:
        files.replace_file(spark, files.single_part_file(spark, staging, ".txt"), f"{directory}/{name}")
    finally:
        files.remove_own(spark, staging)


def _receipt(spark: SparkSession, status, registered_at, path, rows, reason) -> DataFrame:
    return spark.createDataFrame([(status, registered_at, path, rows, reason)], RECEIPT)


def publish_report(spark: SparkSession, root: str, directory: str, name: str = "position_report.csv",
                   portfolio=MAIN_PORTFOLIO, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Check the feeds, build the report for the range, publish it as one CSV file, return a receipt."""
    reason = feed_check(spark, root, start_day, end_day)
    if reason is not None:
        return _receipt(spark, "failed", None, None, 0, reason)
    rep = report.position_report(spark, root, portfolio, start_day, end_day)
    staging, rows = stage_file(spark, rep, directory)
    publish_file(spark, staging, directory, name)
    return _receipt(spark, "published", dt.datetime.now(), f"{directory}/{name}", rows, None)


def position_report_publish(spark: SparkSession, root: str, directory: str | None = None,
                            name: str = "position_report.csv", **params) -> DataFrame:
    """The daily job publishing into a new folder below the shared folder (or ``directory``)."""
    return publish_report(spark, root, directory or run_dir(spark, "published"), name, **params)


def report_csv_export(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                      end_day=END_DAY) -> DataFrame:
    """The text of the published file, line by line, to check a file against.

    Lines are numbered within each plant, after the lines of the plants before it, so no task holds them all.
    """
    shared_dir(spark)
    lines = csv_sink.as_lines(report.position_report(spark, root, portfolio, start_day, end_day)).checkpoint()
    before = Window.orderBy("plant").rowsBetween(Window.unboundedPreceding, -1)  # one row for each plant
    offsets = lines.groupBy("plant").agg(F.count("*").alias("n")).select(
        "plant", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("plant").orderBy(*[F.asc_nulls_first(c) for c in csv_sink.LINE_ORDER[1:]], "line")
    numbered = lines.join(offsets, "plant").select(
        (F.row_number().over(within) + F.col("before") + 1).alias("line_number"), "line")
    header = spark.range(1, 2).select(F.col("id").alias("line_number"), F.lit(csv_sink.header_line()).alias("line"))
    return header.union(numbered)


def run_stages(spark: SparkSession, root: str, directory: str, name: str = "position_report.csv",
               portfolio=MAIN_PORTFOLIO, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """The daily job as a sequence of stages, stopping at the first failing one."""
    state: dict = {}

    def transform():
        rep = report.position_report(spark, root, portfolio, start_day, end_day)
        state["staging"], _ = stage_file(spark, rep, directory)
        return True

    def publish():
        publish_file(spark, state["staging"], directory, name)
        return True

    stages = [
        ("extract_prices", lambda: missing_price_days(spark, root, start_day, end_day).isEmpty()),
        ("extract_commitments", lambda: has_commitments(spark, root, start_day, end_day)),
        ("extract_capacity", lambda: has_readable_workbook(spark, root)),
        ("transform", transform),
        ("publish", publish),
    ]
    rows = []
    for seq, (stage, run) in enumerate(stages, start=1):
        try:
            ok = bool(run())
        except Exception:
            ok = False
        rows.append((seq, stage, "ok" if ok else "error"))
        if not ok:
            break
    return spark.createDataFrame(rows, STAGES)


def position_report_progress(spark: SparkSession, root: str, directory: str | None = None,
                             name: str = "position_report.csv", **params) -> DataFrame:
    return run_stages(spark, root, directory or run_dir(spark, "published"), name, **params)


def day_report(readings, commitments, records, plants, start_day, end_day) -> DataFrame:
    """Report rows for a range with capacity limited to the range."""
    return report.build_position_report(readings, commitments, records, plants, start_day, end_day,
                                        capacity_in_range=True)


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned report table, in report column order."""
    schema = T.StructType([f for f in schemas.REPORT.fields if f.name != "day"] + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*schemas.REPORT_COLUMNS)


def upsert_report(spark: SparkSession, root: str, table: str, start_day, end_day,
                  portfolio=MAIN_PORTFOLIO) -> None:
    """Replace the rows of the range's days in the report table by this run's rows.

    A day for which this run has no rows is left without rows. Only the range's days are written, and the run
    takes effect as a whole or not at all.
    """
    readings, commitments, records, plants = report.report_inputs(spark, root, portfolio, None, start_day, end_day)
    rows = day_report(readings, commitments, records, plants, start_day, end_day).select(*schemas.REPORT_COLUMNS)
    replace_days(rows, table, str(start_day), str(end_day))


def position_report_upsert(spark: SparkSession, root: str, table: str | None = None,
                           runs=(("2024-07-09", "2024-07-14"), ("2024-07-15", "2024-07-20"), ("2024-07-12", "2024-07-16")),
                           portfolio=MAIN_PORTFOLIO) -> DataFrame:
    """Run upserts over the given ranges (overlaps and repeats allowed) and return the table."""
    table = table or run_dir(spark, "report_table")
    for start_day, end_day in runs:
        upsert_report(spark, root, table, start_day, end_day, portfolio)
    return read_days(spark, table, schemas.REPORT)


def backfill_report(spark: SparkSession, root: str, table: str, start_day=None, end_day=None,
                    portfolio=MAIN_PORTFOLIO, max_days: int | None = None) -> list[str]:
    """Build the report table day by day; each day commits with its done mark.

    Days are computed together, up to ``DAYS_AT_ONCE`` in one job, into a new
    staging folder that holds a folder for each day. Each of these is then
    renamed to ``table/day=<day>``; the rename is the commit and the folder is
    the done mark, so a day is either absent or complete, and a day already
    present is never written again. The typed inputs are written once, so no
    job decodes the feeds again. ``max_days`` stops the run after that many
    new days (the rest is done on the next run).
    Returns the days committed by this run.
    """
    readings, commitments, records, plants = report.report_inputs(spark, root, portfolio, None, None, None)
    done = {n.split("=", 1)[1] for n in files.list_names(spark, table) if n.startswith("day=")}
    open_span = start_day is None or end_day is None
    if open_span:
        readings = computed_once(readings)
        span = readings.where(F.col("ts").isNotNull()).agg(F.min("day"), F.max("day")).first()
        start_day = start_day or span[0]
        end_day = end_day or span[1]
    if start_day is None or end_day is None:
        return []
    todo = [d for d in _days(start_day, end_day) if d.isoformat() not in done][:max_days]
    if len(todo) > DAYS_AT_ONCE:
        readings = readings if open_span else computed_once(readings)
        commitments, records = computed_once(commitments), computed_once(records)
    # a day takes its price from the response for that very day
    records = records.where(F.col("ts") == day_start("query_day"))
    committed = []
    for first in range(0, len(todo), DAYS_AT_ONCE):
        days = todo[first : first + DAYS_AT_ONCE]
        rows = day_report(readings, commitments, records, plants, days[0], days[-1]).where(F.col("day").isin(days))
        staging = f"{table}/.staging-{uuid.uuid4().hex[:12]}"
        rows.repartition("day").write.partitionBy("day").parquet(staging)
        written = set(files.list_names(spark, staging))
        for day in days:
            name = f"day={day.isoformat()}"
            if name not in written:
                files.make_dirs(spark, f"{staging}/{name}")  # a day without rows is done as well
            if files.rename(spark, f"{staging}/{name}", f"{table}/{name}"):
                committed.append(day.isoformat())
        files.remove_own(spark, staging)
    return committed


def position_report_backfill(spark: SparkSession, root: str, table: str | None = None, start_day=None,
                             end_day=None, portfolio=MAIN_PORTFOLIO) -> DataFrame:
    """Backfill the report table over the span (default: all days with capacity) and return it."""
    table = table or run_dir(spark, "report_backfill")
    backfill_report(spark, root, table, start_day, end_day, portfolio)
    if not files.path_exists(spark, table):
        return spark.createDataFrame([], schemas.REPORT)
    return read_report_table(spark, table)

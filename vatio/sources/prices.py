"""Spot price feed: landed market data API responses to typed price records.

Each landed response carries a JSON envelope
``{"success":..,"result":{"records":[..]}}``. Bodies are parsed once into
Spark's ``variant`` type, so envelope checks and field extraction run in the
JVM without a fixed record schema; record keys are matched exactly except for
the two spellings of the day key (``Fecha`` and ``fecha``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vatio.functions.time import iso_timestamp
from vatio.schemas import PRICE_DATASET

# Status of a response, in the order the checks apply.
HTTP_ERROR, MALFORMED, MISSING_RECORDS, EMPTY, OK = "http_error", "malformed", "missing_records", "empty", "ok"


def scan_price_feed(responses: DataFrame, dataset: str = PRICE_DATASET, start_day=None, end_day=None) -> DataFrame:
    """Responses of one dataset whose requested day lies in [start_day, end_day].

    Every status and body is kept, re-fetches included. Both filters reach the
    Parquet scan as pushed predicates.
    """
    df = responses.where(F.col("dataset_id") == F.lit(dataset))
    if start_day is not None:
        df = df.where(F.col("query_start") >= F.to_date(F.lit(start_day)))
    if end_day is not None:
        df = df.where(F.col("query_start") <= F.to_date(F.lit(end_day)))
    return df.select("response_id", "query_start", "fetched_at", "http_status", "body")


def _is_json_object(body: Column, parsed: Column) -> Column:
    # Valid JSON whose first non-blank character is "{" is an object.
    return parsed.isNotNull() & body.rlike(r"^[ \t\r\n]*\{")


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add ``is_object`` (body is a JSON object) and ``records`` (array at result.records, else null)."""
    parsed = F.try_parse_json("body")
    return (
        responses.withColumn("_v", parsed)
        .withColumn("is_object", _is_json_object(F.col("body"), F.col("_v")))
        .withColumn(
            "records",
            F.when(F.col("is_object"), F.try_variant_get("_v", "$.result.records", "array<variant>")),
        )
        .drop("_v")
    )


def response_status(http_status: Column, is_object: Column, records: Column) -> Column:
    return (
        F.when(http_status != 200, F.lit(HTTP_ERROR))
        .when(~is_object, F.lit(MALFORMED))
        .when(records.isNull(), F.lit(MISSING_RECORDS))
        .when(F.size(records) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def feed_status(responses: DataFrame, dataset: str = PRICE_DATASET) -> DataFrame:
    """Whether each landed response of a dataset delivered usable records, and how many.

    status: http_error, malformed, missing_records, empty or ok; records is
    the array length for ok and empty, else null.
    """
    env = with_envelope(responses.where(F.col("dataset_id") == F.lit(dataset)))
    status = response_status(F.col("http_status"), F.col("is_object"), F.col("records"))
    return env.select(
        "response_id",
        F.col("query_start").alias("query_day"),
        "fetched_at",
        "http_status",
        status.alias("status"),
        F.when(status.isin(OK, EMPTY), F.size("records")).cast("int").alias("records"),
    )


def _field(rec: Column, key: str, type_: str) -> Column:
    return F.try_variant_get(rec, f"$.{key}", type_)


def day_key_text(rec: Column) -> Column:
    """The record's ``Fecha`` value if that key is present, else its ``fecha`` value, as text."""
    present = F.variant_get(rec, "$.Fecha", "variant").isNotNull()
    return F.when(present, _field(rec, "Fecha", "string")).otherwise(_field(rec, "fecha", "string"))


def _exploded(env: DataFrame, *keep: str) -> DataFrame:
    return (
        env.select(*keep, F.posexplode("records").alias("rec_index", "rec"))
        .select(
            *keep,
            F.col("rec_index").cast("int").alias("rec_index"),
            day_key_text(F.col("rec")).alias("ts_text"),
            _field(F.col("rec"), "CodigoVariable", "string").alias("variable"),
            _field(F.col("rec"), "Version", "string").alias("version"),
            _field(F.col("rec"), "Valor", "double").alias("price"),
        )
    )


def unwrap_price_records(responses: DataFrame, dataset: str = PRICE_DATASET) -> DataFrame:
    """Every successful response envelope flattened to one row per record, re-fetches included."""
    env = with_envelope(
        responses.where((F.col("dataset_id") == F.lit(dataset)) & (F.col("http_status") == 200))
    )
    return _exploded(env.where(F.col("records").isNotNull()), "response_id")


def counted_responses(responses: DataFrame, dataset: str = PRICE_DATASET) -> DataFrame:
    """For each requested day, the latest usable response (ties: larger response_id).

    Usable means HTTP 200 and a JSON object holding an array at
    result.records, possibly empty. Keeps query_start, response_id, records.
    """
    env = with_envelope(
        responses.where((F.col("dataset_id") == F.lit(dataset)) & (F.col("http_status") == 200))
        .select("response_id", "query_start", "fetched_at", "body")
    ).where(F.col("records").isNotNull())
    latest = Window.partitionBy("query_start").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return (
        env.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("query_start", "response_id", "fetched_at", "records")
    )


def price_records(responses: DataFrame, dataset: str = PRICE_DATASET) -> DataFrame:
    """Typed price records from the latest usable response of each requested day.

    Columns: query_day, response_id, rec_index, ts, variable, version, price.
    ts is the day key read as a timestamp (date-only text means midnight).
    """
    counted = counted_responses(responses, dataset).withColumnRenamed("query_start", "query_day")
    return _exploded(counted, "query_day", "response_id").select(
        "query_day",
        "response_id",
        "rec_index",
        iso_timestamp(F.col("ts_text"), date_only_ok=True).alias("ts"),
        "variable",
        "version",
        "price",
    )


def malformed_responses(responses: DataFrame, dataset: str = PRICE_DATASET) -> DataFrame:
    """HTTP 200 responses whose body is not a JSON object holding an array at result.records."""
    env = with_envelope(
        responses.where((F.col("dataset_id") == F.lit(dataset)) & (F.col("http_status") == 200))
        .select("response_id", "body")
    )
    return env.where(F.col("records").isNull()).select("response_id")

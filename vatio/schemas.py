"""Declared schemas of the landed inputs and the report, and default parameters."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed inputs. Times are local wall-clock times without zone.
PLANTS = T.StructType([
    T.StructField("plant_code", T.StringType()),
    T.StructField("plant_name", T.StringType()),
    T.StructField("agent_code", T.StringType()),
    T.StructField("technology", T.StringType()),
    T.StructField("nameplate_mw", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PORTFOLIO_MEMBERS = T.StructType([
    T.StructField("portfolio_id", T.StringType()),
    T.StructField("plant_code", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("added_by", T.StringType()),
    T.StructField("note", T.StringType()),
])

MARKET_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("query_start", T.DateType()),
    T.StructField("query_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

DISPATCH_RECORDS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("FechaHora", T.StringType()),
    T.StructField("CodigoPlanta", T.StringType()),
    T.StructField("CodigoUnidad", T.StringType()),
    T.StructField("Valor", T.DoubleType()),
])

CAPACITY_WORKBOOKS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("agent_code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "plants": PLANTS,
    "portfolio_members": PORTFOLIO_MEMBERS,
    "market_responses": MARKET_RESPONSES,
    "dispatch_records": DISPATCH_RECORDS,
    "capacity_workbooks": CAPACITY_WORKBOOKS,
}

# Typed tables produced by the ingest jobs.
PRICE_RECORDS = T.StructType([
    T.StructField("query_day", T.DateType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("rec_index", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("variable", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

COMMITMENTS = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("msg_offset", T.LongType()),
])

WORKBOOK_ROWS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("plant", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kwh", T.DoubleType()),
])

CAPACITY_READINGS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("plant", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("kwh", T.DoubleType()),
])

REPORT = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("capacity_kwh", T.DoubleType()),
    T.StructField("commitment_kwh", T.DoubleType()),
    T.StructField("net_kwh", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount_mcop", T.DoubleType()),
    T.StructField("operation", T.StringType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Report headers of the published CSV, in column order (the desk's Spanish names).
REPORT_HEADERS = {
    "plant": "CodigoPlanta",
    "day": "Fecha",
    "capacity_kwh": "Capacidad (Kwh)",
    "commitment_kwh": "Compromiso (Kwh)",
    "net_kwh": "Consolidado (Kwh)",
    "price": "Valor",
    "amount_mcop": "Compromisos_MMCOP",
    "operation": "Operación",
}

# Defaults of the daily job.
PRICE_DATASET = "96D56E"        # market data API dataset of spot prices
PRICE_VARIABLE = "PPBOGReal"     # daily spot price series
PRICE_VERSION = "TXR"            # final published version
MAIN_PORTFOLIO = "PF001"
START_DAY = "2024-07-09"
END_DAY = "2024-07-20"
BUY = "Compra"
SELL = "Vender"

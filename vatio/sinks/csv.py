"""The report as CSV text: Spanish headers, shortest numbers, empty fields for nulls."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from vatio.schemas import REPORT_COLUMNS, REPORT_HEADERS

#: The order of the published rows; nulls come first.
LINE_ORDER = ["plant", "day", "price", "amount_mcop", "operation"]


@F.pandas_udf(T.StringType())
def shortest_number(values: pd.Series) -> pd.Series:
    """The fewest digits that read back as the same double: 60000.0, -0.25, 1e+16, 1e-05; null for null and NaN.

    The JVM's own text may have a digit too many, so this runs in Python, on the report's few rows.
    """
    return values.map(lambda x: repr(float(x) + 0.0), na_action="ignore").astype(object).where(values.notna(), None)


def _field(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        text = shortest_number(c)
    elif isinstance(kind, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
        text = F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    return F.coalesce(text, F.lit(""))


def header_line() -> str:
    return ",".join(REPORT_HEADERS[c] for c in REPORT_COLUMNS)


def as_lines(report: DataFrame) -> DataFrame:
    """Every report row as ``line``, its CSV record, beside the columns that order it."""
    fields = [_field(F.col(c), report.schema[c].dataType) for c in REPORT_COLUMNS]
    return report.select(*LINE_ORDER, F.concat_ws(",", *fields).alias("line"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as one UTF-8 file in the new folder ``path``: the header, then the rows in order."""
    lines = as_lines(report).withColumn("header", F.lit(False))
    header = report.sparkSession.range(1).select(
        *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in LINE_ORDER],
        F.lit(header_line()).alias("line"), F.lit(True).alias("header"))
    order = [F.desc("header"), *[F.asc_nulls_first(c) for c in LINE_ORDER], "line"]
    lines.unionByName(header).repartition(1).sortWithinPartitions(*order).select("line").write.text(path, lineSep="\n")

"""A table of days in which every run writes only its own days.

A run's rows go to a folder of their own. A manifest says which run's folder
holds each day; manifests are numbered, and the newest one is the table. Creating
the next manifest is the commit. If another run has taken that number, this run
reads what it left and tries the next, so neither loses its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from vatio.sinks import files
from vatio.sinks.tables import new_version

MANIFEST = "manifest-"


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest manifest, and the run that holds each day."""
    names = [n for n in files.list_names(spark, path) if n.startswith(MANIFEST)]
    if not names:
        return 0, {}
    lines = spark.read.text(f"{path}/{names[-1]}").collect()  # one for each day
    return int(names[-1].removeprefix(MANIFEST)), dict(row["value"].split(" ") for row in lines if row["value"])


def replace_days(df: DataFrame, path: str, start_day: str, end_day: str) -> None:
    """Replace the rows of all days from ``start_day`` to ``end_day`` by those of ``df``; days it lacks become empty.

    Folders of earlier runs stay, for readers that still use an older manifest.
    """
    spark, run = df.sparkSession, f"run-{new_version()}"
    df.withColumn("_day", F.col("day")).write.partitionBy("_day").parquet(f"{path}/{run}")
    own = {n.removeprefix("_day="): run for n in files.list_names(spark, f"{path}/{run}") if n.startswith("_day=")}
    while True:
        number, days = _newest(spark, path)
        days = {day: held for day, held in days.items() if not start_day <= day <= end_day} | own
        staged = f"{path}/{run}/_manifest-{number}"
        files.write_text(spark, staged, "".join(f"{day} {held}\n" for day, held in sorted(days.items())))
        if files.rename(spark, staged, f"{path}/{MANIFEST}{number + 1:010d}"):
            return


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    _, days = _newest(spark, path)
    folders = [f"{path}/{run}/_day={day}" for day, run in days.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

"""Portfolio membership as a plant list, and filters by it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F


def portfolio_plants(members: DataFrame, portfolio: str) -> DataFrame:
    """Distinct non-null plant codes of one portfolio, exactly as typed."""
    return (
        members.where((F.col("portfolio_id") == F.lit(portfolio)) & F.col("plant_code").isNotNull())
        .select(F.col("plant_code").alias("plant"))
        .distinct()
    )


def all_portfolio_plants(members: DataFrame) -> DataFrame:
    """Distinct (portfolio_id, plant) pairs with non-null ids and codes."""
    return (
        members.where(F.col("portfolio_id").isNotNull() & F.col("plant_code").isNotNull())
        .select("portfolio_id", F.col("plant_code").alias("plant"))
        .distinct()
    )


def filter_portfolio(df: DataFrame, plants: DataFrame | Iterable[str] | None, column: str = "plant") -> DataFrame:
    """Rows whose plant code equals a portfolio code exactly (case and spaces count).

    ``plants`` is a one-column DataFrame ``plant``, a list of codes, or None
    for all plants. A list becomes an ``IN`` predicate that reaches the scan;
    a DataFrame becomes a left semi join, which Spark broadcasts when the
    plant list is small and shuffles otherwise.
    """
    if plants is None:
        return df
    if isinstance(plants, DataFrame):
        keyed = plants.select(F.col(plants.columns[0]).alias("_p")).distinct()
        return df.join(keyed, df[column] == keyed["_p"], "left_semi")
    return df.where(F.col(column).isin(list(plants)))

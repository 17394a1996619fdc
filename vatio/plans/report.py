"""The valued daily position report and its variants.

For each portfolio plant and day: capacity minus commitments, valued at the
final daily spot price and labelled ``Compra`` (buy) or ``Vender`` (sell).

Plan shape: the portfolio filter and the date range are applied before the
two daily aggregations (the range reaches the Parquet scan of the price feed;
the plant filter is a semi join Catalyst pushes below the de-duplication
window), each input is aggregated per (plant, day) with map-side partial
sums, the two aggregates are joined on (plant, day), and the small price
lookup is joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio import schemas
from vatio.functions.money import round_half_even, trade_side, value_position
from vatio.operators import joins, ordering, prices as price_ops, totals
from vatio.operators.portfolio import all_portfolio_plants, filter_portfolio, portfolio_plants
from vatio.plans import inputs
from vatio.schemas import END_DAY, MAIN_PORTFOLIO, PRICE_VARIABLE, PRICE_VERSION, START_DAY


def plant_days(readings: DataFrame, commitments: DataFrame, plants, start_day=START_DAY, end_day=END_DAY,
               strict: bool = False, capacity_in_range: bool = False, keys=("plant",)) -> DataFrame:
    """Daily capacity matched with daily commitments for the portfolio's plants.

    ``plants`` is a DataFrame of plant codes (column ``plant``, optionally
    with ``portfolio_id``), a list of codes, or None for all plants.
    Commitments are limited to the range; capacity only when
    ``capacity_in_range``. ``strict`` drops input rows with nulls in the
    fields the report uses.
    """
    cap_in = readings.where(F.col("ts").isNotNull())
    com_in = commitments
    if strict:
        cap_in = cap_in.where(F.col("plant").isNotNull() & F.col("kwh").isNotNull())
        com_in = com_in.where(F.col("kwh").isNotNull())
    if capacity_in_range:
        cap_in = price_ops.in_range(cap_in.withColumn("_d", F.to_date("ts")), "_d", start_day, end_day).drop("_d")
    com_in = price_ops.in_range(com_in, "day", start_day, end_day)
    plant_codes = plants.select("plant") if isinstance(plants, DataFrame) else plants
    cap = totals.capacity_totals(filter_portfolio(cap_in, plant_codes)).select("plant", "day", "capacity_kwh")
    com = totals.commitment_totals(filter_portfolio(com_in, plant_codes)).select("plant", "day", "commitment_kwh")
    pos = joins.match_commitments(cap, com)
    if isinstance(plants, DataFrame) and "portfolio_id" in plants.columns:
        pos = pos.join(plants.select("portfolio_id", "plant"), "plant")
    return pos


def report_lookup(records: DataFrame, start_day=START_DAY, end_day=END_DAY, variable=PRICE_VARIABLE,
                  version=PRICE_VERSION, strict: bool = False) -> DataFrame:
    """The (ts, price) lookup of one series, limited to responses for days in range."""
    if strict:
        records = records.where(
            F.col("ts").isNotNull() & F.col("variable").isNotNull() & F.col("version").isNotNull()
            & F.col("price").isNotNull()
        )
    return price_ops.price_lookup(price_ops.in_range(records, "query_day", start_day, end_day), variable, version)


def valued(positions: DataFrame, lookup: DataFrame, rounded: bool = True) -> DataFrame:
    """Attach prices, value the net position and label it; round price and amount last."""
    rep = joins.attach_prices(positions, lookup)
    amount = value_position("net_kwh", "price")
    rep = rep.withColumn("_amount", amount)
    price = round_half_even("price") if rounded else F.col("price")
    amt = round_half_even("_amount") if rounded else F.col("_amount")
    extra = ["portfolio_id"] if "portfolio_id" in positions.columns else []
    return rep.select(
        *extra, "plant", "day", "capacity_kwh", "commitment_kwh", "net_kwh",
        price.alias("price"), amt.alias("amount_mcop"), trade_side("_amount").alias("operation"),
        F.col("_amount").alias("amount_raw"),
    )


def build_position_report(readings: DataFrame, commitments: DataFrame, records: DataFrame, plants,
                          start_day=START_DAY, end_day=END_DAY, variable=PRICE_VARIABLE, version=PRICE_VERSION,
                          strict: bool = False, capacity_in_range: bool = False, rounded: bool = True,
                          keep_raw_amount: bool = False) -> DataFrame:
    """The report from typed inputs. Columns as ``schemas.REPORT`` (plus portfolio_id when given)."""
    pos = plant_days(readings, commitments, plants, start_day, end_day, strict, capacity_in_range)
    if strict:
        pos = pos.where(F.col("commitment_kwh").isNotNull())
    rep = valued(pos, report_lookup(records, start_day, end_day, variable, version, strict), rounded)
    return rep if keep_raw_amount else rep.drop("amount_raw")


def report_inputs(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, as_of=None,
                  start_day=START_DAY, end_day=END_DAY, plants=None):
    """Typed readings, commitments (already limited to the plants and range), prices and plant list."""
    if plants is None and portfolio is not None:
        plants = portfolio_plants(inputs.members(spark, root), portfolio)
    codes = plants.select("plant") if plants is not None else None
    return (
        inputs.readings(spark, root, as_of),
        inputs.commitments(spark, root, as_of, codes, start_day, end_day),
        inputs.price_records(spark, root, as_of=as_of),
        plants,
    )


def position_report(spark: SparkSession, root: str, portfolio: str | None = MAIN_PORTFOLIO,
                    start_day=START_DAY, end_day=END_DAY, variable=PRICE_VARIABLE, version=PRICE_VERSION,
                    keep_raw_amount: bool = False) -> DataFrame:
    """Valued daily position per portfolio plant over a date range."""
    readings, commitments, records, plants = report_inputs(spark, root, portfolio, None, start_day, end_day)
    return build_position_report(readings, commitments, records, plants, start_day, end_day, variable, version,
                                 keep_raw_amount=keep_raw_amount)


def position_report_strict(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                           end_day=END_DAY) -> DataFrame:
    """The report without incomplete input rows and without plant-days lacking commitments."""
    readings, commitments, records, plants = report_inputs(spark, root, portfolio, None, start_day, end_day)
    return build_position_report(readings, commitments, records, plants, start_day, end_day, strict=True)


def position_report_preview(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                            end_day=END_DAY, n: int = 5) -> DataFrame:
    """The first rows of the unrounded report, ordered by plant, day and price."""
    readings, commitments, records, plants = report_inputs(spark, root, portfolio, None, start_day, end_day)
    rep = build_position_report(readings, commitments, records, plants, start_day, end_day, rounded=False)
    return ordering.preview(rep, n)


def position_report_as_of(spark: SparkSession, root: str, as_of="2024-07-15 00:00:00", portfolio=MAIN_PORTFOLIO,
                          start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """The report as it would have been computed at ``as_of``, from what had landed by then."""
    readings, commitments, records, plants = report_inputs(spark, root, portfolio, as_of, start_day, end_day)
    return build_position_report(readings, commitments, records, plants, start_day, end_day)


def all_portfolios_report(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """The report for every portfolio in one pass, tagged with portfolio_id.

    Totals are computed once per plant across all portfolios and then fanned
    out to each portfolio holding the plant.
    """
    pairs = all_portfolio_plants(inputs.members(spark, root))
    readings, commitments, records, _ = report_inputs(spark, root, None, None, start_day, end_day, plants=pairs)
    return build_position_report(readings, commitments, records, pairs, start_day, end_day)


def left_over_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that only one side has, with ``is_old``; equal rows cancel one for one.

    Energy is compared to the millionth of a kWh, so sums that differ by the order of adding are equal.
    """
    energy = ("capacity_kwh", "commitment_kwh", "net_kwh")
    compared = [F.round(c, 6).alias(f"_{c}") if c in energy else F.col(c) for c in schemas.REPORT_COLUMNS]
    row = F.struct(*schemas.REPORT_COLUMNS)
    counted = (old.withColumn("n", F.lit(1)).unionByName(new.withColumn("n", F.lit(-1))).groupBy(*compared)
               .agg(F.sum("n").alias("n"), F.max(F.when(F.col("n") > 0, row)).alias("old"), F.max(F.when(F.col("n") < 0, row)).alias("new")))
    left = counted.where("n <> 0").select(
        F.when(F.col("n") > 0, F.col("old")).otherwise(F.col("new")).alias("row"), (F.col("n") > 0).alias("is_old"),
        F.explode(F.sequence(F.lit(1), F.abs("n"))))
    return left.select("row.*", "is_old")


def position_report_diff(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY, end_day=END_DAY,
                         old_as_of="2024-07-22 00:00:00", new_as_of=None) -> DataFrame:
    """What late data changed in the report between two moments; no ``new_as_of`` takes all that has landed."""
    old, new = (position_report_as_of(spark, root, moment, portfolio, start_day, end_day) for moment in (old_as_of, new_as_of))
    return changed_rows(left_over_rows(old, new))


def changed_rows(rows: DataFrame) -> DataFrame:
    """Old and new rows of a plant-day side by side, matched in order of price, amount and operation."""
    values = [c for c in schemas.REPORT_COLUMNS if c not in ("plant", "day")]
    order = ["price", "amount_mcop", "operation", "capacity_kwh", "commitment_kwh"]
    numbered = rows.withColumn("seq", F.row_number().over(
        Window.partitionBy("plant", "day", "is_old").orderBy(*[F.asc_nulls_first(c) for c in order])))
    sides = numbered.groupBy("plant", "day", "seq").agg(
        F.max(F.when(F.col("is_old"), F.struct(*values))).alias("old"),
        F.max(F.when(~F.col("is_old"), F.struct(*values))).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides.select("plant", "day", "seq", change.alias("change"),
                        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")])

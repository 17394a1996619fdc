"""vatio: daily energy trading positions on Spark.

The library reads the raw landed feeds of an energy trading desk (spot price
API responses, day-ahead dispatch commitment messages and capacity workbooks
uploaded by generating companies), turns them into typed tables, and computes
the valued daily position of each plant: declared capacity minus committed
energy, valued at the final spot price and labelled as a purchase (`Compra`)
or a sale (`Vender`).

Every step is a plain function from DataFrames (or Columns) to DataFrames, so
callers compose them with ``DataFrame.transform`` and Catalyst plans the whole
job at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]

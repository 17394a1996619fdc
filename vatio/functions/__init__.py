"""Column functions: time parsing and truncation, valuation, labels, rounding."""

from vatio.functions.money import net_position, round_half_even, trade_side, value_position
from vatio.functions.time import day_start, hour_of, iso_timestamp, parse_timestamp, to_day

__all__ = [
    "day_start", "hour_of", "iso_timestamp", "parse_timestamp", "to_day",
    "net_position", "round_half_even", "trade_side", "value_position",
]

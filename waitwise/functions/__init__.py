"""Column expressions shared by the operators: exact rounding and text cleaning."""

from waitwise.functions.exact import (
    diff_2dp,
    gap_pct,
    hundredths,
    round_2dp_half_even,
    round_ratio_half_away,
    round_ratio_half_even,
    share_pct,
)
from waitwise.functions.text import count_is_number, count_value, period_to_date, strip_ws

__all__ = [
    "count_is_number",
    "count_value",
    "diff_2dp",
    "gap_pct",
    "hundredths",
    "period_to_date",
    "round_2dp_half_even",
    "round_ratio_half_away",
    "round_ratio_half_even",
    "share_pct",
    "strip_ws",
]

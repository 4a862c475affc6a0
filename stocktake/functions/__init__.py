"""Column expressions used by the operators; all run inside Spark's codegen."""

from stocktake.functions.numbers import exact_sum, parse_number, slot_count, zero_fill
from stocktake.functions.text import UNICODE_WHITESPACE, normalize_name, strip_ws
from stocktake.functions.time import (
    local_date,
    local_stamp,
    local_wall_clock,
    parse_instant,
    task_name,
)

__all__ = [
    "UNICODE_WHITESPACE", "exact_sum", "local_date", "local_stamp",
    "local_wall_clock", "normalize_name", "parse_instant", "parse_number",
    "slot_count", "strip_ws", "task_name", "zero_fill",
]

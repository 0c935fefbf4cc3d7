"""Column expressions used by the operators.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from clickfeatures.functions.timestamps import (
    parse_visit_time,
    visit_time_format,
    signup_day,
    strict_day,
    utc_day_number,
    utc_date,
    time_slice,
    utc_hour,
    ts_literal,
)
from clickfeatures.functions.text import fold_case_expr
from clickfeatures.functions.ordering import nulls_last_key, int_div

__all__ = [
    "parse_visit_time",
    "visit_time_format",
    "signup_day",
    "strict_day",
    "utc_day_number",
    "utc_date",
    "utc_hour",
    "time_slice",
    "ts_literal",
    "fold_case_expr",
    "nulls_last_key",
    "int_div",
]

"""Column expressions: text clean-up, parsing, months, formats, names."""

from courtier.functions.dates import SECONDS_PER_MONTH, month_key, month_start, tenure_months
from courtier.functions.parse import parse_fee, parse_number, parse_timestamp
from courtier.functions.text import (clean_text, lower_email, number_to_text, pad_department,
                                     strip_ws, to_text)

__all__ = [
    "SECONDS_PER_MONTH", "clean_text", "lower_email", "month_key", "month_start",
    "number_to_text", "pad_department", "parse_fee", "parse_number", "parse_timestamp",
    "strip_ws", "tenure_months", "to_text",
]

"""Relative time expressions such as `now-1d`, where `now` is a timestamp column without a time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    hour,
    lit,
    lpad,
    minute,
    month,
    second,
    year,
)

_OFFSET = r"([+-]\d+)([hdwM])"
_UNITS = {"h": (1, "HOUR"), "d": (1, "DAY"), "w": (7, "DAY"), "M": (1, "MONTH")}
_FORMAT_FIELDS = {
    "yyyy": year,
    "MM": month,
    "dd": day,
    "HH": hour,
    "mm": minute,
    "ss": second,
}


def shift_time(now: Column, expression: str) -> Column:
    """Apply signed offsets in hours (h), days (d), weeks (w) and months (M) from left to right.

    Month offsets preserve the time of day and clamp the day to the end of the month.
    """
    normalized = expression.replace(" ", "")
    if not re.fullmatch(f"now(?:{_OFFSET})*", normalized):
        raise ValueError(f"not a relative time: {expression!r}")
    for amount, unit in re.findall(_OFFSET, normalized):
        factor, field = _UNITS[unit]
        now = now + expr(f"INTERVAL '{int(amount) * factor}' {field}")
    return now


def format_time(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp using yyyy, MM, dd, HH, mm and ss. Everything else in `pattern` is literal.

    Avoids `date_format`, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    parts = re.split(f"({'|'.join(_FORMAT_FIELDS)})", pattern)

    def render(part: str) -> Column:
        extract_field = _FORMAT_FIELDS.get(part)
        return (
            lpad(extract_field(timestamp).cast("string"), len(part), "0")
            if extract_field
            else lit(part)
        )

    return concat(*(render(part) for part in parts if part))


def relative_time(
    now: Column, expression: str, pattern: str = "yyyy-MM-dd HH:mm:ss"
) -> Column:
    """Apply `shift_time` and format the result with `pattern`."""
    return format_time(shift_time(now, expression), pattern)

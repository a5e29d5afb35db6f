"""Column functions: keys, times, labels and flags, all Spark built-in expressions."""

from blotter.functions.dates import (
    DAY_FORMAT,
    EVENT_TIME_FORMAT,
    ISO_TIME_FORMAT,
    format_day,
    hours_between,
    incident_day_text,
    parse_event_time,
    parse_iso_time,
    parse_us_time,
)
from blotter.functions.keys import lenient_int, strict_int
from blotter.functions.text import (
    exact_decimal,
    id_order_key,
    is_false,
    is_true,
    location_label,
    normalize_type,
    street_of,
)

__all__ = [
    "DAY_FORMAT", "EVENT_TIME_FORMAT", "ISO_TIME_FORMAT", "exact_decimal", "format_day", "hours_between",
    "id_order_key", "incident_day_text", "is_false", "is_true", "lenient_int",
    "location_label", "normalize_type", "parse_event_time", "parse_iso_time",
    "parse_us_time",
    "strict_int", "street_of",
]

"""Column → Column building blocks shared by the operators."""
from .labels import digits_as_int, is_arrest, normalize_label, normalize_location, status_code
from .mocodes import mo_code_set
from .occurrence import (
    clock_micros,
    hours_between,
    delay_days,
    occurrence_text,
    occurrence_timestamp,
    pad_time,
    report_day,
    strip_time_suffix,
)
from .victims import age_band, parse_age, victim_age_group

__all__ = [
    "age_band", "clock_micros", "hours_between", "delay_days", "digits_as_int",
     "is_arrest", "mo_code_set", "normalize_label",
    "normalize_location", "occurrence_text", "occurrence_timestamp", "pad_time",
    "parse_age", "report_day", "status_code", "strip_time_suffix", "victim_age_group",
]

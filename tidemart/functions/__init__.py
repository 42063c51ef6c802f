"""Column expressions shared by the operators. All run inside the JVM."""

from tidemart.functions.json import is_json_object, json_object, parsed_once, stamped_message
from tidemart.functions.text import (
    decimal_text_ok,
    mask_prefix,
    plain_int_text_ok,
    contains_all_terms,
    search_terms,
)
from tidemart.functions.time import (
    age_in_years,
    epoch_ms,
    strict_date,
    utc_date_of_ms,
    utc_hour_of_ms,
    utc_ms_of_datetime,
    valid_datetime_text,
)

__all__ = [
    "age_in_years",
    "contains_all_terms",
    "decimal_text_ok",
    "epoch_ms",
    "is_json_object",
    "json_object",
    "mask_prefix",
    "parsed_once",
    "plain_int_text_ok",
    "search_terms",
    "stamped_message",
    "strict_date",
    "utc_date_of_ms",
    "utc_hour_of_ms",
    "utc_ms_of_datetime",
    "valid_datetime_text",
]

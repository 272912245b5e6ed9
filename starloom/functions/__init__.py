"""Column expressions: lenient casts, day-number dates and label rules."""

from starloom.functions.casts import lenient_int, lenient_long, int_text
from starloom.functions.dates import (
    EPOCH,
    sas_day_flag,
    sas_day_status,
    sas_to_date,
    sas_to_date_or_month_start,
    sas_to_date_or_null,
    month_start,
    date_to_sas_day,
    sas_day_of,
)
from starloom.functions.labels import compose_label, resolve_precedence, precedence_branch

__all__ = [
    "lenient_int",
    "lenient_long",
    "int_text",
    "EPOCH",
    "sas_day_flag",
    "sas_day_status",
    "sas_to_date",
    "sas_to_date_or_month_start",
    "sas_to_date_or_null",
    "month_start",
    "date_to_sas_day",
    "sas_day_of",
    "compose_label",
    "resolve_precedence",
    "precedence_branch",
]

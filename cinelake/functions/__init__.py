"""Column expressions shared by the operators: text parsing and row checks.

All of them are built from Spark's own functions, so they stay inside generated code and
behave the same whether ANSI mode is on or off.
"""

from cinelake.functions.parsing import (
    critic_month,
    critic_score_fraction,
    decimal_number,
    duration_group,
    iso_date,
    release_year,
    review_month,
    runtime_minutes,
    runtime_minutes_any_form,
    whole_number_part,
)
from cinelake.functions.rows import null_count

__all__ = [
    "critic_month",
    "critic_score_fraction",
    "decimal_number",
    "duration_group",
    "iso_date",
    "null_count",
    "release_year",
    "review_month",
    "runtime_minutes",
    "runtime_minutes_any_form",
    "whole_number_part",
]

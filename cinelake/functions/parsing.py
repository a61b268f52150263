"""Parsing of the text fields the sources carry: ratings, scores, dates and runtimes.

Each function takes a Column and returns a Column. Text that does not have the expected
form gives NULL rather than an error, so one malformed row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (the very end of the text), so a trailing line break never matches.

# A decimal number: optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Release dates: a year, a year and month, or a full date; month and day may have one digit.
YEAR_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\z"

# Runtimes written as hours and minutes, hours alone, or minutes alone.
HOURS_MINUTES_TEXT = r"^([0-9]+)h ([0-9]+)min\z"
HOURS_TEXT = r"^([0-9]+)h\z"
MINUTES_TEXT = r"^([0-9]+)min\z"

# English month names as user-review dates spell them ('9 May 2003').
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
REVIEW_DATE_TEXT = r"^([0-9]{1,2}) (" + "|".join(MONTH_NAMES) + r") ([0-9]{4})\z"

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def decimal_number(text: Column) -> Column:
    """The double a text holds when, trimmed of spaces, it is a decimal number ('7', ' 7 ', '8.0').

    Anything else ('7/10', 'n/a', '', NULL) gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def whole_number_part(text: Column) -> Column:
    """The integer part of a trimmed decimal number, as a long ('3.5' -> 3, '-2.9' -> -2).

    The digits are cut, not rounded. Non-numbers ('3/5', 'B+', '') give NULL.
    """
    trimmed = F.trim(text)
    sign = F.regexp_extract(trimmed, r"^([+-]?)", 1)
    digits = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(trimmed.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))


def release_year(text: Column) -> Column:
    """Calendar year of a 'yyyy', 'yyyy-M[M]' or 'yyyy-M[M]-d[d]' date; NULL for other text."""
    return F.when(text.rlike(YEAR_DATE_TEXT), F.year(text.try_cast("date")))


def _digits(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("bigint")


def runtime_minutes(duration: Column) -> Column:
    """Minutes of a runtime written exactly '<H>h <M>min'; any other form gives NULL."""
    hours = _digits(duration, HOURS_MINUTES_TEXT, 1)
    minutes = _digits(duration, HOURS_MINUTES_TEXT, 2)
    return F.when(
        duration.rlike(HOURS_MINUTES_TEXT), F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    )


def runtime_minutes_any_form(duration: Column) -> Column:
    """Minutes of a trimmed runtime written '<H>h <M>min', '<H>h' or '<M>min'; else NULL."""
    trimmed = F.trim(duration)
    return (
        F.when(trimmed.rlike(HOURS_MINUTES_TEXT), runtime_minutes(trimmed))
        .when(trimmed.rlike(HOURS_TEXT), F.try_multiply(_digits(trimmed, HOURS_TEXT, 1), F.lit(60)))
        .when(trimmed.rlike(MINUTES_TEXT), _digits(trimmed, MINUTES_TEXT, 1))
    )


def duration_group(minutes: Column) -> Column:
    """Smallest multiple of 15 at least ``minutes`` (90 -> 90, 91 -> 105), in whole numbers."""
    return F.try_add(minutes, F.pmod(-minutes, F.lit(15)))


def review_month(text: Column) -> Column:
    """'yyyy-MM' of a user-review date written '<d> <Month> <yyyy>' that names a real day."""
    day = F.regexp_extract(text, REVIEW_DATE_TEXT, 1)
    name = F.regexp_extract(text, REVIEW_DATE_TEXT, 2)
    year = F.regexp_extract(text, REVIEW_DATE_TEXT, 3)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    iso = F.format_string("%s-%02d-%02d", year, month.cast("int"), day.try_cast("int"))
    valid = text.rlike(REVIEW_DATE_TEXT) & iso.try_cast("date").isNotNull()
    return F.when(valid, F.substring(iso, 1, 7))


def critic_month(text: Column) -> Column:
    """'yyyy-MM' of a critic-review date written 'yyyy-MM-dd' that names a real day."""
    valid = text.rlike(ISO_DATE_TEXT) & text.try_cast("date").isNotNull()
    return F.when(valid, F.substring(text, 1, 7))


def iso_date(text: Column) -> Column:
    """The day a 'yyyy-MM-dd' text names; NULL for other text and for days that don't exist."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


# Letter grades from lowest to highest; a grade's score is its position over the top position.
LETTER_GRADES = ["F", "D-", "D", "D+", "C-", "C", "C+", "B-", "B", "B+", "A-", "A", "A+"]

FRACTION_TEXT = r"^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)\z"


def critic_score_fraction(score: Column) -> Column:
    """A critic's score on a 0..1 scale, from a fraction ('3/5', '3.5/5', '7/10') or a letter
    grade ('B+'), after trimming spaces.

    Fractions above 1 or over 0, and bare numbers (whose scale is unknown), give NULL.
    """
    trimmed = F.trim(score)
    top = F.lit(float(len(LETTER_GRADES) - 1))
    grade = F.array_position(F.array(*[F.lit(g) for g in LETTER_GRADES]), trimmed)
    numerator = F.regexp_extract(trimmed, FRACTION_TEXT, 1).try_cast("double")
    denominator = F.regexp_extract(trimmed, FRACTION_TEXT, 3).try_cast("double")
    fraction = F.when(trimmed.rlike(FRACTION_TEXT) & (denominator > 0), numerator / denominator)
    return (
        F.when(grade > 0, (grade - 1) / top)
        .when((fraction >= 0) & (fraction <= 1), fraction)
    )

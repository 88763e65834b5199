"""Display labels for reports: letter grades, capacity status, subjects and times of day."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, regexp_extract, when

from rollbook.functions.numbers import integer_divide
from rollbook.model import policy


def letter_grade(grade: Column) -> Column:
    """Map a grade to a letter, preserving nulls. No range check applies: 105 is an A, -5 an F."""
    letter = when(grade.isNull(), None)
    for label, threshold in policy.LETTER_THRESHOLDS.items():
        letter = letter.when(grade >= threshold, label)
    return letter.otherwise(policy.FAILING_LETTER)


def fullness(seats_left: Column, near_margin: int = policy.NEAR_MARGIN) -> Column:
    """Classify an offering as full, nearly full (at most `near_margin` seats left) or available."""
    return (
        when(seats_left > near_margin, policy.HAS_ROOM)
        .when(seats_left > 0, policy.NEARLY_FULL)
        .otherwise(policy.FULL)
    )


def subject(course_code: Column | str) -> Column:
    """Extract the leading ASCII letters of a course code, or an empty string if there are none."""
    return regexp_extract(course_code, "^[A-Za-z]*", 0)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:MM:SS``. The end of the day is ``24:00:00``."""
    fields = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    hh, mm, ss = (lpad(field.cast("string"), 2, "0") for field in fields)
    return concat(hh, lit(":"), mm, lit(":"), ss)

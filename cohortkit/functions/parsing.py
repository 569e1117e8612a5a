"""Column expressions that type raw text fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen and
never leaves the JVM. None of the expressions can raise on bad input: invalid text gives null,
and the callers decide whether a null means "reject the row".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted day text: four-digit year, month and day in one or two digits, then optionally a
# space or 'T' followed by anything (a time of day, a zone ...). The day part is the text before
# the first space or 'T'; it must have this shape and be a real calendar day.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FORMAT = "yyyy-M-d"

# Accepted number text after trimming: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Words such as 'NaN' or 'Infinity' are not numbers here.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# White space trimmed from both ends of ids and values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove white space at both ends (Spark's one-argument ``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is null or empty after trimming white space."""
    return col.isNull() | (strip_space(col) == F.lit(""))


def parse_day(col: Column) -> Column:
    """Parse day text into a DATE, or null when the text is not a real calendar day.

    The strict date parser rejects '2014-02-30' and '2014-13-01' instead of rolling them over,
    and ``try_to_date`` returns null rather than raising, so bad rows can be set aside. Two
    plain splits, one shape check and one parse per row keep the expression cheap in the scan.
    """
    head = F.substring_index(F.substring_index(col, " ", 1), "T", 1)
    shaped = head.rlike(DAY_SHAPE) & ~head.startswith("0000")
    return F.when(shaped, F.try_to_date(head, DAY_FORMAT))


def is_number(col: Column) -> Column:
    """True when the trimmed text is a decimal number (see ``NUMBER_PATTERN``)."""
    return strip_space(col).rlike(NUMBER_PATTERN)


def parse_value(col: Column) -> Column:
    """Event value: blank gives 0.0, a number gives its double, anything else null."""
    text = strip_space(col)
    return (
        F.when(col.isNull() | (text == F.lit("")), F.lit(0.0))
        .when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    )


def outcome_label(col: Column) -> Column:
    """Outcome label: 1.0 only for the exact text '1'; anything else, null included, is 0.0."""
    return F.when(F.coalesce(col == F.lit("1"), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def seeded_bucket(key: Column, seed: int = 11, buckets: int = 10000) -> Column:
    """Hash bucket of a text key: first 8 hex digits of md5('<seed>:' || key), modulo ``buckets``.

    The bucket depends on the key alone, never on row order or partitioning, so a split made
    with it is reproducible on any cluster layout.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


# The pattern a loader uses to name a CSV file's view: the last word of the path, with an
# optional lower-case '.csv' after it. \w is ASCII letters, digits and underscore.
VIEW_NAME_PATTERN = r"(\w+)(\.csv)?$"


def view_name(path: Column) -> Column:
    """View name of a file path by ``VIEW_NAME_PATTERN``; the whole path when it does not match."""
    return F.when(path.rlike(VIEW_NAME_PATTERN), F.regexp_extract(path, VIEW_NAME_PATTERN, 1)).otherwise(path)

"""Strict parsing of raw strings into numeric types. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, nullif, regexp_extract, when

# Placeholders for missing values in upstream exports.
BLANKS = ("", "nan")
# User exports flag corrupted values with this suffix.
JUNK_SUFFIX = "_bad"


def present(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*BLANKS), text)


def trusted(text: Column) -> Column:
    """Replace missing-value placeholders and values flagged as corrupted with null."""
    return when(~text.endswith(JUNK_SUFFIX), present(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def as_integer(text: Column) -> Column:
    """Parse a bigint. ``6.0`` is accepted because exports upcast integer columns with nulls to float."""
    return null_if_empty(
        regexp_extract(text, r"\A(-?[0-9]++)(?:\.0*+)?\z", 1)
    ).try_cast("bigint")


def as_number(text: Column) -> Column:
    """Parse a plain decimal number as a double, rejecting exponents, padding, commas and units."""
    number = when(text.rlike(r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"), text).try_cast(
        "double"
    )
    # Adding zero normalizes -0.0 to 0.0, so equal rows have identical representations.
    return number + 0.0


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown without changing its value.

    The optimizer inlines a column's expression into every filter that references it. It does not
    inline through a generator, so an expensive parse selected this way runs once per row.
    """
    return explode(array(value))

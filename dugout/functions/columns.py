"""Scalar column helpers: null-safe ratios, unit stripping, quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Back-quote a column name so dots, slashes and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def strip_unit_to_int(text: Column, unit: str) -> Column:
    """Remove the exact text ``unit`` and read what is left as an integer.

    What is left must be, after trimming surrounding spaces, an optional sign
    followed by digits; anything else (NULL, empty text, other units or
    capitalisations) gives NULL rather than an error.
    """
    rest = F.trim(F.replace(text, F.lit(unit), F.lit("")))
    return F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("int"))


def replace_text(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def round_half_even(c: Column, digits: int = 4) -> Column:
    """Round half to even (banker's rounding), as report tables print statistics."""
    return F.bround(c, digits)


def scientific(c: Column, digits: int = 6) -> Column:
    """A p-value as text in scientific notation, e.g. ``1.234568e-05``."""
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}e", c.cast("double")))


def pair_label(a: Column, b: Column) -> Column:
    """``"a vs b"`` with spaces removed from the names, as pair tables label their rows."""
    return F.concat_ws("vs", F.replace(a.cast("string"), F.lit(" "), F.lit("")),
                       F.replace(b.cast("string"), F.lit(" "), F.lit("")))

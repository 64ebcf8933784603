"""Text cleaning of report cells, labels and pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A printed decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. Rejects nan, inf, 1_000 and type suffixes such as 12d.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Any Unicode white space, non-breaking spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def strip_space(col: Column) -> Column:
    """Remove outer white space of any kind (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def collapse_space(col: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(col, _SPACE_RUN, " "))


def clean_label(col: Column, lower: bool = True) -> Column:
    """Report label as matched against aliases: null as empty, spaces collapsed, trimmed."""
    out = collapse_space(F.coalesce(col, F.lit("")))
    return F.lower(out) if lower else out


def parse_number(col: Column, strip_rupee: bool = False) -> Column:
    """Printed number to double, or null when it is not a plain decimal number.

    Commas (including Indian lakh grouping) and outer white space are removed; the e-way
    variant also removes rupee signs.
    """
    s = F.regexp_replace(col, ",", "")
    if strip_rupee:
        s = F.regexp_replace(s, "₹", "")
    s = strip_space(s)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def page_text(html: Column) -> Column:
    """Plain text of a page: tags, ``&nbsp;`` and ``&amp;`` become spaces, white space collapses.

    The ends are not trimmed.
    """
    s = F.regexp_replace(html, "<[^>]*>", " ")
    s = F.regexp_replace(s, "&nbsp;|&amp;", " ")
    return F.regexp_replace(s, _SPACE_RUN, " ")


def file_extension(filename: Column) -> Column:
    """Lower-cased text after the last dot, null when the name has no dot."""
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1)))


def file_stem(filename: Column) -> Column:
    """The file name before its last dot (the whole name when it has none)."""
    ext_len = F.length(F.substring_index(filename, ".", -1))
    return F.when(filename.contains("."),
                  filename.substr(F.lit(1), F.length(filename) - ext_len - 1)).otherwise(filename)

"""Stable observation keys.

The key of an observation is the MD5 of ``source|yyyy-MM-dd|dims`` where ``dims`` is the
dimensions map as compact JSON with keys sorted and every character outside ASCII written as
a ``\\uXXXX`` escape, the form Python's ``json.dumps(..., sort_keys=True,
separators=(",", ":"))`` produces. Only texts that hold a character to escape are taken apart into
characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but printable ASCII, quotes and backslashes.
_SPECIAL = r"""[^ -~]|["\\]"""
# JSON escapes of the control characters that have a short form.
_SHORT_ESCAPES = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}


def _escape_char(c: Column) -> Column:
    code = F.ascii(c)
    out = F.when(c == '"', F.lit('\\"')).when(c == "\\", F.lit("\\\\"))
    for k, v in _SHORT_ESCAPES.items():
        out = out.when(code == k, F.lit(v))
    hi = code - 0x10000
    pair = F.concat(F.format_string("\\u%04x", F.lit(0xD800) + F.shiftright(hi, 10)),
                    F.format_string("\\u%04x", F.lit(0xDC00) + hi.bitwiseAND(0x3FF)))
    return (out.when(code < 32, F.format_string("\\u%04x", code))
            .when(code > 0xFFFF, pair)
            .when(code > 127, F.format_string("\\u%04x", code))
            .otherwise(c))


def json_string(s: Column) -> Column:
    """``s`` as an ASCII-only JSON string literal, quotes included."""
    chars = F.regexp_extract_all(s, F.lit("(?s)(.)"), 1)
    escaped = F.when(s.rlike(_SPECIAL), F.array_join(F.transform(chars, _escape_char), "")).otherwise(s)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def sorted_dimensions_json(dimensions: Column) -> Column:
    """Compact, key-sorted, ASCII-only JSON of a string map."""
    entries = F.array_sort(F.map_entries(dimensions))
    parts = F.transform(entries, lambda e: F.concat(json_string(e["key"]), F.lit(":"), json_string(e["value"])))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def observation_key(source: Column, observation_date: Column, dimensions: Column) -> Column:
    text = F.concat_ws("|", source, F.date_format(observation_date, "yyyy-MM-dd"), sorted_dimensions_json(dimensions))
    return F.md5(text)

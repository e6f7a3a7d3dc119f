"""Text cell rules: null tokens, white space, control characters, numbers."""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cell values that read as null: the default missing-value tokens of the
#: pandas CSV reader, which survey crews' files were written against.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

NBSP = " "

#: Characters removed before bulk loading: backslash, LF, CR and TAB.
CONTROL_CHARS = "\\\n\r\t"

# Plain white space only (space, tab, line breaks, form feed, vertical tab),
# leaving U+00A0 alone.
_ASCII_OUTER_WS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def na_to_null(c: Column) -> Column:
    """Null for a cell that is exactly one of :data:`NA_TOKENS`."""
    return F.when(~c.isin(*NA_TOKENS), c)


def _unicode_white_space() -> str:
    """The Unicode White_Space characters: the separator categories plus the
    control characters TAB, LF, VT, FF, CR and NEL."""
    seps = (chr(i) for i in range(0x110000) if unicodedata.category(chr(i)) in ("Zs", "Zl", "Zp"))
    return "\t\n\x0b\x0c\r\x85" + "".join(seps)


UNICODE_WHITE_SPACE = _unicode_white_space()


def strip_unicode(c: Column) -> Column:
    """Strip Unicode white space (U+00A0 included) from both ends."""
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def strip_plain(c: Column) -> Column:
    """Strip plain white space from both ends; U+00A0 stays."""
    return F.regexp_replace(c, _ASCII_OUTER_WS, "")


def clean_cell(c: Column) -> Column:
    """Delete U+00A0 anywhere, then strip white space at both ends."""
    return strip_unicode(F.translate(c, NBSP, ""))


def strip_control(c: Column) -> Column:
    """Delete backslash, LF, CR and TAB (not replace)."""
    # Looking for them is much cheaper than translating, and few cells hold any.
    found = reduce(or_, [c.contains(character) for character in CONTROL_CHARS])
    return F.when(found, F.translate(c, CONTROL_CHARS, "")).otherwise(c)


def format_double(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in E notation.

    ``1240.7``, ``-113.21875``, ``0.0``; null stays null.  The digits are the JVM's own; of
    very large or very small values, which it writes as ``d.ddE-5``, the point is moved.
    """
    plain = c.cast("string")
    pattern = r"^-?(\d)\.(\d+)E(-?\d+)$"
    digits = F.concat(F.regexp_extract(plain, pattern, 1),
                      F.regexp_replace(F.regexp_extract(plain, pattern, 2), "0+$", ""))
    exponent = F.regexp_extract(plain, pattern, 3).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    moved = F.concat(F.when(plain.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(plain.contains("E"), moved).otherwise(plain)


def _sql_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


#: The NA tokens as an SQL list, for reference queries in SQL.
NA_SQL = "(" + ", ".join(_sql_literal(t) for t in NA_TOKENS) + ")"
#: SQL (RE2) pattern of Unicode white space at either end of a text.
OUTER_WS_SQL = r"'^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$'"

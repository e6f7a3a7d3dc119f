"""Casting text cells to their declared types.

A cell casts when, with outer white space ignored, it is a decimal number
(optional sign, digits with an optional fraction, optional exponent) for a
number type, a whole such number for an integer type, or a date written
``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` (time dropped) or ``M/D/YYYY`` for a
date.  Each cast returns the value and a *failed* flag that is true for a
non-null cell that does not cast, so rows can be kept aside as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from sagebrush.functions.text import strip_unicode

NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _is_text(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def to_double(c: Column) -> tuple[Column, Column]:
    t = strip_unicode(c)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return value, c.isNotNull() & value.isNull()


def to_bigint(c: Column) -> tuple[Column, Column]:
    t = strip_unicode(c)
    as_double = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    # The double has the range and the decimal the digits to tell whole values.
    exact = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    whole = (as_double == F.floor(as_double)) & (exact == F.floor(exact))
    value = (F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
             .when(whole, exact.try_cast("bigint")))
    return value, c.isNotNull() & value.isNull()


def to_date(c: Column) -> tuple[Column, Column]:
    t = strip_unicode(c)
    value = (F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
             .when(t.rlike(ISO_DATETIME_PATTERN),
                   F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
             .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy")))
    return value, c.isNotNull() & value.isNull()


def to_timestamp(c: Column) -> tuple[Column, Column]:
    t = strip_unicode(c)
    value = (F.when(t.rlike(ISO_DATETIME_PATTERN),
                    F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
             .when(t.rlike(ISO_DATE_PATTERN),
                   F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
             .when(t.rlike(US_DATE_PATTERN), F.try_to_timestamp(t, F.lit("M/d/yyyy"))))
    return value.cast("timestamp_ntz"), c.isNotNull() & value.isNull()


def cast_cell(c: Column, source_type: DataType, target: str) -> tuple[Column, Column]:
    """Cast ``c`` (of ``source_type``) to the Spark type name ``target``.

    Returns ``(value, failed)``.  Cells that are already typed (numbers read
    from a typed file) are cast directly and never fail.
    """
    if target == "string":
        return (c if _is_text(source_type) else c.cast("string")), F.lit(False)
    if not _is_text(source_type):
        value = c.try_cast(target)
        return value, c.isNotNull() & value.isNull()
    if target == "double":
        return to_double(c)
    if target == "bigint":
        return to_bigint(c)
    if target == "date":
        return to_date(c)
    if target == "timestamp":
        return to_timestamp(c)
    raise ValueError(f"no cast rule for type {target!r}")

"""Text exports: the bulk-load (COPY) text format and JSON Lines.

The bulk-load format is headerless, tab-separated UTF-8 with ``\\N`` for
null.  Text cells lose backslash, LF, CR and TAB (they would break the
format) and are not quoted; integers are written in decimal and doubles in
their shortest round-trip form with at least one digit after the point.
Files hold at most ``max_rows`` lines each (``maxRecordsPerFile``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, StringType, StructType,
                               TimestampNTZType, TimestampType)

from sagebrush.functions.text import format_double, strip_control

NULL_MARK = "\\N"


def _cell(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        text = strip_control(c)
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = format_double(c.cast("double"))
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, StructType):
        text = strip_control(F.to_json(c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def copy_text_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, line)``: each row encoded as one bulk-load text line, columns
    in table order."""
    cells = [_cell(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(*keep, F.concat_ws("\t", *cells).alias("line"))


def write_copy_text(lines: DataFrame, path: str, max_rows: int = 10_000) -> None:
    """Write the ``line`` column as UTF-8 text files of at most ``max_rows``
    lines, without header."""
    (lines.select("line").write.mode("errorifexists").option("maxRecordsPerFile", max_rows)
     .option("lineSep", "\n").text(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines with every column present (nulls written as null)."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines back with a known schema (no inference)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)

"""Relational targets over JDBC.

Reads split a table into parallel ranges of a numeric id column; appends
match the target's columns by name, strip backslash, LF, CR and TAB from
text (the bulk-load rule) and write in batches.  Spark commits per partition,
so a failed batch fails its task and the job reports it; callers validate
rows before writing (see the load plan) rather than rely on rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sagebrush.functions.text import strip_control


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int = 4,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``column``;
    the bounds come from the table itself."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = bounds
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)


def append_by_name(df: DataFrame, url: str, table: str, target_columns: list[str],
                   batch_size: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to an existing table, columns matched by name (absent
    ones null), text stripped of control characters, ``batch_size`` rows per
    batch."""
    cols = []
    for name in target_columns:
        if name in df.columns:
            c = F.col(name)
            if isinstance(df.schema[name].dataType, StringType):
                c = strip_control(c)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).alias(name))
    props = {**(properties or {}), "batchsize": str(batch_size)}
    df.select(*cols).write.jdbc(url, table, mode="append", properties=props)

"""Keys, orphans and constraint checks.

Plot keys are compared exactly (case, spaces and U+00A0 count).  The header's
*keys of a packet* are the non-null ``PrimaryKey`` values of its header rows.
Checks return the violating keys or rows with a reason instead of failing, so
a load can report them.

Membership tests are semi/anti joins against distinct key tables, never
``isin`` lists on the driver; counts are aggregations, which Spark combines
map-side, so a key held by a large share of rows never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagebrush.operators.dictionary import INTEGER_RANGES, TableSpec

KEY = "PrimaryKey"
#: Whole rows that one task compares when it looks for repeats.
ROWS_PER_RANGE = 500_000


def header_keys(headers: DataFrame, per_packet: bool = True) -> DataFrame:
    """Distinct non-null header keys, per packet or over all packets."""
    cols = ["packet_id", KEY] if per_packet else [KEY]
    return headers.where(F.col(KEY).isNotNull()).select(*cols).distinct()


def drop_orphans(child: DataFrame, headers: DataFrame, any_packet: bool = False) -> DataFrame:
    """Child rows whose key is among the header keys of their own packet (or
    of any packet).  Null keys go; repeats and values are kept."""
    on = [KEY] if any_packet else ["packet_id", KEY]
    # Repeated keys do no harm here, and an aggregate above the shuffle would keep
    # Spark from splitting the partition of a plot that holds much of the rows.
    keys = headers.where(F.col(KEY).isNotNull()).select(*on)
    return child.join(keys, on, "left_semi").select(*child.columns)


def orphan_keys(children: Mapping[str, DataFrame], headers: DataFrame) -> DataFrame:
    """Per packet, child table and distinct key (null is one value) absent
    from the packet's header keys: the number of raw child rows."""
    keys = header_keys(headers).withColumn("_known", F.lit(True))
    parts = []
    for name, child in children.items():
        counts = child.groupBy("packet_id", KEY).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(keys, ["packet_id", KEY], "left")
                     .where(F.col("_known").isNull())
                     .select("packet_id", F.lit(name).alias("table_name"), KEY, "rows"))
    return _union(parts)


def exclude_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Drop rows whose key is in ``keys`` (a one-column frame); a null key is
    excluded exactly when the list holds null.  An empty list changes nothing."""
    excluded = keys.select(F.col(keys.columns[0]).alias("_excluded"))
    return df.join(excluded, F.col(key).eqNullSafe(F.col("_excluded")), "left_anti")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of a stored table; nulls compare equal, text exactly.

    Rows move once, into ranges over all columns.  Neighbours in a range are alike, so they
    compress well, and a range is small enough to be compared in memory.  Combining rows
    before they move would write them to disk, as few of them repeat.
    """
    ranges = math.ceil(df.count() / ROWS_PER_RANGE) or 1
    return df.repartitionByRange(ranges, *df.columns).dropDuplicates()


def check_primary_key(headers: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that are null or held by two or more rows: ``(key, reason, rows,
    packets)``."""
    per_key = headers.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("packet_id").alias("packets"))
    reason = (F.when(F.col(key).isNull(), "null_key")
              .when(F.col("rows") > 1, "duplicate_key"))
    return (per_key.select(key, reason.alias("reason"), "rows", "packets")
            .where(F.col("reason").isNotNull()))


def check_unique(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Non-null keys held by more than one row, per table."""
    parts = [df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
             .select(F.lit(name).alias("table_name"), key, "rows")
             for name, df in tables.items()]
    return _union(parts)


def missing_keys(child: DataFrame, parent_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-null keys of ``child`` absent from ``parent_keys``."""
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    return keys.join(parent_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def check_foreign_key(children: Mapping[str, DataFrame], parent_keys: DataFrame,
                      key: str = KEY) -> DataFrame:
    """Non-null child keys absent from ``parent_keys``, with their row count."""
    parents = parent_keys.select(key).where(F.col(key).isNotNull()).distinct()
    parts = [df.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
             .join(parents, key, "left_anti")
             .select(F.lit(name).alias("table_name"), key, "rows")
             for name, df in children.items()]
    return _union(parts)


def check_not_null(df: DataFrame, required: Sequence[str], id_cols: Sequence[str],
                   null_when=None) -> DataFrame:
    """One row per row and required column that is null: ``(*id_cols, field)``.
    ``null_when`` maps a column to the condition that makes it null."""
    null_when = null_when or (lambda c: c.isNull())
    missing = F.concat(*[F.when(null_when(F.col(c)), F.array(F.lit(c)))
                         .otherwise(F.array().cast("array<string>")) for c in required])
    return df.select(*id_cols, F.explode(missing).alias("field"))


def bound_limits(spec: TableSpec) -> list[tuple[str, str, int, int | None]]:
    """``(field, kind, limit, low)`` per bounded field: declared text width or
    narrow integer range."""
    out = []
    for f in spec.fields:
        if f.length is not None and f.spark_type == "string":
            out.append((f.name, "width", int(f.length), None))
        elif f.declared_type in INTEGER_RANGES:
            lo, hi = INTEGER_RANGES[f.declared_type]
            out.append((f.name, "range", hi, lo))
    return out


def check_bounds(tables: Mapping[str, tuple[DataFrame, list[tuple[str, str, int, int | None]]]]
                 ) -> DataFrame:
    """Count values beyond their limit, one aggregation pass per table.

    ``tables`` maps a table name to its rows and limits (see
    :func:`bound_limits`).  Text width counts Unicode characters.  Returns
    ``(table_name, field, limit, violations)`` for fields with violations.
    """
    parts = []
    for name, (df, limits) in tables.items():
        limits = [lim for lim in limits if lim[0] in df.columns]
        if not limits:
            continue
        aggs = []
        for field, kind, limit, low in limits:
            c = F.col(field)
            bad = F.length(c) > limit if kind == "width" else (c < low) | (c > limit)
            aggs.append(F.count_if(c.isNotNull() & bad).alias(field))
        counts = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(field).alias("field"), F.lit(limit).cast("bigint").alias("limit"),
                     F.col(field).cast("bigint").alias("violations"))
            for field, _, limit, _ in limits]))
        parts.append(counts.select(F.lit(name).alias("table_name"), stack.alias("s"))
                     .select("table_name", "s.*").where(F.col("violations") > 0))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

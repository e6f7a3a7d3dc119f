"""Stored Parquet targets: creation from the dictionary, appends, history.

A target table is a Parquet folder.  Its schema comes from the dictionary:
``packet_id`` for bookkeeping, ``rid`` (a row id) first for child tables, and
the declared fields with their mapped types (bit as ``int``).  Writes never
update a folder they are reading: appends add files, and versioned tables
replace whole partitions (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from sagebrush.functions.casts import ISO_DATE_PATTERN, US_DATE_PATTERN, to_date
from sagebrush.functions.geometry import to_ewkt
from sagebrush.functions.text import strip_plain
from sagebrush.operators.dictionary import TableSpec

#: Tables stored without a row id.
NO_RID_TABLES = ("dataHeader", "tblProject")
HISTORY_SCHEMA = ("rid bigint, Table string, Field string, DataType string, Length bigint, "
                  "Uploaded date, Version string")
RESTORED_SCHEMA = ("row_no int, Table string, Field string, DataType string, Length bigint, "
                   "Uploaded date, Version string")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def target_columns(spec: TableSpec) -> list[tuple[str, str]]:
    """``(name, type)`` of a stored target: rid (child tables) and the
    declared fields, in dictionary order."""
    cols = [] if spec.name in NO_RID_TABLES else [("rid", "bigint")]
    return cols + [(f.name, f.spark_type) for f in spec.fields]


def target_schema(spec: TableSpec, bookkeeping: tuple[tuple[str, str], ...] = ()) -> StructType:
    return StructType([StructField(n, _parse_datatype_string(t))
                       for n, t in [*bookkeeping, *target_columns(spec)]])


def create_target_tables(spark: SparkSession, specs: dict[str, TableSpec], root: str,
                         bookkeeping: tuple[tuple[str, str], ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Create ``<root>/<table>`` for every table whose types all map, when
    absent.  Returns ``(created, refused)``: the created tables' columns
    ``(table_name, position, field, data_type)`` and the tables that cannot
    be created with the unknown type names.  Existing tables are untouched."""
    created, refused = [], []
    for name in sorted(specs):
        spec = specs[name]
        if not spec.creatable:
            refused.append((name, ", ".join(spec.unknown_types)))
            continue
        path = f"{root}/{name}"
        if path_exists(spark, path):
            continue
        schema = target_schema(spec, bookkeeping)
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        first = 0 if name not in NO_RID_TABLES else 1
        created += [(name, first + i, n, t) for i, (n, t) in enumerate(target_columns(spec))]
    return (spark.createDataFrame(created, "table_name string, position int, field string, data_type string"),
            spark.createDataFrame(refused, "table_name string, unknown_types string"))


def conform_to(df: DataFrame, schema: StructType, geometry_fields: tuple[str, ...] = ()) -> DataFrame:
    """Select ``df``'s columns by name in ``schema`` order and types; columns
    the target has and ``df`` lacks are null.  A point column fills a declared
    geometry field as EWKT text."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in geometry_fields and "point" in df.columns:
            cols.append(to_ewkt(F.col("point")).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def create_or_append(df: DataFrame, spec: TableSpec, path: str,
                     bookkeeping: tuple[tuple[str, str], ...] = (("packet_id", "bigint"),)) -> bool:
    """Append ``df`` to the target at ``path`` by column name, creating the
    target from the dictionary when absent.  An empty ``df`` is skipped and
    creates nothing; returns whether rows were appended."""
    if df.isEmpty():
        return False
    spark = df.sparkSession
    if path_exists(spark, path):
        schema = spark.read.parquet(path).schema
    else:
        schema = target_schema(spec, bookkeeping)
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    geometry = tuple(f.name for f in spec.fields if f.is_geometry)
    conform_to(df, schema, geometry).write.mode("append").parquet(path)
    return True


def _history_rows(dictionary: DataFrame) -> DataFrame:
    return dictionary.withColumns({c: strip_plain(F.col(c)) for c in ("Table", "Field", "DataType")})


def publish_dictionary(dictionary: DataFrame, version: str, run_date: dt.date,
                       history_path: str) -> None:
    """Append one dictionary version to the history table, stamped with
    ``run_date``; publishing a version again replaces it.  ``rid`` continues
    from the largest id of the other versions, in ``row_no`` order."""
    from sagebrush.operators.rowid import assign_ids
    spark = dictionary.sparkSession
    start = 0
    if path_exists(spark, history_path):
        others = (spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
                  .where(F.col("Version") != version))
        start = others.agg(F.max("rid")).first()[0] or 0
    rows = (_history_rows(dictionary.where(F.col("Version") == version))
            .select("Version", "row_no", "Table", "Field", "DataType",
                    F.col("Length").cast("bigint").alias("Length"),
                    F.lit(run_date).cast("date").alias("Uploaded")))
    ided = assign_ids(rows, ["row_no"], start)
    (ided.select("rid", "Table", "Field", "DataType", "Length", "Uploaded", "Version")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Version").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return (spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
            .select("rid", "Version", "Table", "Field", "DataType", "Length", "Uploaded"))


def restore_dictionary(backup: DataFrame, history_path: str) -> None:
    """Reload dictionary versions from a backup (workbook rows): names
    stripped at both ends, ``Uploaded`` parsed as a date (ISO or month-first;
    anything else null).  Each restored version replaces its partition."""
    given = strip_plain(F.col("Uploaded"))
    uploaded, _ = to_date(F.when(given.rlike(ISO_DATE_PATTERN) | given.rlike(US_DATE_PATTERN), given))
    rows = _history_rows(backup).select(
        "row_no", "Table", "Field", "DataType", F.col("Length").cast("bigint").alias("Length"),
        uploaded.alias("Uploaded"), "Version")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Version").parquet(history_path))


def read_restored(spark: SparkSession, history_path: str) -> DataFrame:
    return (spark.read.schema(RESTORED_SCHEMA).parquet(history_path)
            .select("Version", "row_no", "Table", "Field", "DataType", "Length", "Uploaded"))

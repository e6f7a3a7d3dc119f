"""The data dictionary: field lists, types and versions.

Dictionary rows are ``(Version, row_no, Table, Field, DataType, Length,
Uploaded)``.  Names are cleaned (U+00A0 deleted, outer white space stripped)
before use.  Within a version and table a repeated field keeps the position of
its first row and the type and length of its last row.

The dictionary is metadata: a few hundred rows per version.  It is
aggregated with Spark and then collected once into :class:`TableSpec`
objects that drive the plans of the data tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagebrush.functions.text import clean_cell

CURRENT_VERSION = "2023.1"

#: Dictionary type name (lower case) to Spark type name.
TYPE_MAP = {
    "text": "string",
    "varchar": "string",
    "integer": "bigint",
    "bigint": "bigint",
    "smallint": "bigint",
    "real": "double",
    "double precision": "double",
    "numeric": "double",
    "bit": "int",
    "date": "date",
    "timestamp": "timestamp",
    "geometry": "string",
    "postgis.geometry": "string",
}

#: Declared ranges of the narrow integer types.
INTEGER_RANGES = {
    "smallint": (-32768, 32767),
    "integer": (-2147483648, 2147483647),
}

TEXT_COLUMNS = ("Table", "Field", "DataType", "Uploaded")


def clean_whitespace(dictionary: DataFrame) -> DataFrame:
    """Clean the text cells of dictionary rows; other columns unchanged."""
    return dictionary.withColumns({
        c: clean_cell(F.col(c)) for c in TEXT_COLUMNS if c in dictionary.columns})


def dictionary_fields(dictionary: DataFrame) -> DataFrame:
    """One row per ``(Version, Table, Field)``: position and last type/length."""
    cleaned = clean_whitespace(dictionary)
    per_field = cleaned.groupBy("Version", "Table", "Field").agg(
        F.min("row_no").alias("_first"),
        F.max_by(F.struct("DataType", "Length"), "row_no").alias("_last"))
    # A dictionary table holds at most a few hundred fields, so ranking them
    # within their table is a small window.
    order = Window.partitionBy("Version", "Table").orderBy("_first")
    return per_field.select(
        "Version", "Table", "Field",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("_last.DataType").alias("DataType"),
        F.col("_last.Length").cast("bigint").alias("Length"))


def dictionary_version_diff(dictionary: DataFrame, old: str = "2022.1",
                            new: str = CURRENT_VERSION) -> DataFrame:
    """Fields added, removed or changed (type, ignoring case, or length)."""
    fields = dictionary_fields(dictionary).withColumn("DataType", F.lower("DataType"))
    a = fields.where(F.col("Version") == old).select(
        "Table", "Field", F.col("DataType").alias("old_type"),
        F.col("Length").alias("old_length"), F.lit(True).alias("_in_old"))
    b = fields.where(F.col("Version") == new).select(
        "Table", "Field", F.col("DataType").alias("new_type"),
        F.col("Length").alias("new_length"), F.lit(True).alias("_in_new"))
    both = a.join(b, ["Table", "Field"], "full_outer")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_type").eqNullSafe(F.col("new_type"))
                    | ~F.col("old_length").eqNullSafe(F.col("new_length")), "changed"))
    return both.select(
        F.col("Table").alias("table_name"), F.col("Field").alias("field"),
        change.alias("change"), "old_type", "new_type", "old_length", "new_length",
    ).where(F.col("change").isNotNull())


@dataclass(frozen=True)
class FieldSpec:
    name: str
    position: int
    declared_type: str          # lower-case dictionary type name
    length: int | None

    @property
    def spark_type(self) -> str | None:
        return TYPE_MAP.get(self.declared_type)

    @property
    def is_bit(self) -> bool:
        return self.declared_type == "bit"

    @property
    def is_geometry(self) -> bool:
        return self.declared_type in ("geometry", "postgis.geometry")


@dataclass(frozen=True)
class TableSpec:
    """Declared fields of one dictionary table in one version."""

    name: str
    version: str
    fields: tuple[FieldSpec, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def creatable(self) -> bool:
        """Whether every declared type maps to a Spark type."""
        return all(f.spark_type is not None for f in self.fields)

    @property
    def unknown_types(self) -> list[str]:
        return sorted({f.declared_type for f in self.fields if f.spark_type is None})


def table_specs(dictionary: DataFrame, version: str = CURRENT_VERSION) -> dict[str, TableSpec]:
    """Collect the declared fields of every table of ``version``."""
    rows = (dictionary_fields(dictionary)
            .where(F.col("Version") == version)
            .orderBy("Table", "position").collect())
    by_table: dict[str, list[FieldSpec]] = {}
    for r in rows:
        by_table.setdefault(r["Table"], []).append(FieldSpec(
            r["Field"], r["position"], (r["DataType"] or "").lower(), r["Length"]))
    return {t: TableSpec(t, version, tuple(fs)) for t, fs in by_table.items()}


def declared_fields(dictionary: DataFrame, version: str = CURRENT_VERSION) -> DataFrame:
    """``(Table, Field, position, DataType, Length, data_type)`` of one version,
    with ``data_type`` the mapped Spark type name (null when unknown)."""
    mapping = F.create_map(*[F.lit(x) for kv in TYPE_MAP.items() for x in kv])
    return (dictionary_fields(dictionary).where(F.col("Version") == version)
            .drop("Version")
            .withColumn("data_type", mapping[F.lower("DataType")]))

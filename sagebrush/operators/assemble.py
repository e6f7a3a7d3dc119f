"""Assembling a survey table: raw text cells to the clean typed table.

For one dictionary table the steps are, in one plan over all packets:

1. rename column aliases to their dictionary spelling (exact case);
2. read NA tokens as null and cast every declared field present in the file,
   bit fields by the per-packet bit rule; a row with any failing cell is a
   reject and is kept aside with the field and raw value of each failure;
3. stamp ``ProjectKey`` with the packet's project key and ``DateLoadedInDb``
   with the load date, where the dictionary declares them;
4. keep the declared fields in dictionary order (absent ones are skipped),
   replace the header's geometry with a point built from its coordinates;
5. keep rows that repeat within a packet once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sagebrush.functions import bits
from sagebrush.functions.casts import cast_cell
from sagebrush.functions.geometry import POINT_TYPE, make_point
from sagebrush.functions.text import na_to_null
from sagebrush.operators.dictionary import TableSpec

#: Known column aliases and their dictionary spelling (exact case).
ALIASES = {
    "EcologicalSiteId": "EcologicalSiteID",
    "project_key": "ProjectKey",
    "DateLoadedInDB": "DateLoadedInDb",
    "modis_val": "Value",
}

PROJECT_KEY = "ProjectKey"
LOAD_DATE = "DateLoadedInDb"
FAILURES = "_failures"
GEOMETRY_TEXT = "_geometry_text"
FAILURE_TYPE = "array<struct<field:string,raw_value:string,reason:string>>"


@dataclass(frozen=True)
class LoadRules:
    """Per-table loader rules beyond the dictionary."""

    #: Coordinates the point geometry is built from; it replaces the
    #: declared geometry field in place.
    point_from: tuple[str, str] | None = None
    #: Declared fields the loader supplies itself.
    stamped: tuple[str, ...] = (PROJECT_KEY, LOAD_DATE)
    point_name: str = "point"


DEFAULT_RULES = {
    "dataHeader": LoadRules(point_from=("Longitude_NAD83", "Latitude_NAD83")),
}


def rules_for(table: str) -> LoadRules:
    return DEFAULT_RULES.get(table, LoadRules())


def rename_aliases(df: DataFrame, aliases: dict[str, str] = ALIASES) -> DataFrame:
    """Rename alias columns by exact name; a column is left alone when its
    dictionary spelling is already present.  Order and values are kept."""
    names = list(df.columns)
    new = [aliases[c] if c in aliases and aliases[c] not in names else c for c in names]
    return df if new == names else df.toDF(*new)


def conform_columns(df: DataFrame, spec: TableSpec,
                    keep: tuple[str, ...] = ("packet_id",)) -> DataFrame:
    """Keep ``keep`` then the declared fields present, in dictionary order."""
    present = set(df.columns)
    return df.select(*keep, *[f for f in spec.field_names if f in present])


def packet_project_keys(project_sheets: DataFrame) -> DataFrame:
    """``(packet_id, project_key)``: the key of each packet's first sheet row,
    as written (padding kept, null when that cell is null)."""
    return project_sheets.groupBy("packet_id").agg(
        F.min_by("project_key", "row_no").alias("project_key"))


class Assembled(NamedTuple):
    typed: DataFrame     # every raw row, typed, with its failure list
    clean: DataFrame     # rows without failures, output columns, deduplicated
    rejects: DataFrame   # rows with failures: packet_id, raw (cells), failures
    columns: list[str]   # output columns of ``clean``


@dataclass
class _Plan:
    spec: TableSpec
    rules: LoadRules
    present: list[str] = field(default_factory=list)
    output: list[str] = field(default_factory=list)


def _plan(df: DataFrame, spec: TableSpec, rules: LoadRules) -> _Plan:
    plan = _Plan(spec, rules)
    cols = set(df.columns)
    for f in spec.fields:
        if f.name in cols:
            plan.present.append(f.name)
        if f.name in cols or f.name in rules.stamped:
            if f.is_geometry and rules.point_from:
                plan.output.append(rules.point_name)
            else:
                plan.output.append(f.name)
    return plan


def type_rows(raw: DataFrame, spec: TableSpec, loaded_on: dt.date | None,
              project_keys: DataFrame | None,
              rules: LoadRules | None = None) -> tuple[DataFrame, list[str]]:
    """Type every raw row.  Returns the typed rows (``packet_id``, output
    columns, ``_failures``) and the output column names."""
    rules = rules or rules_for(spec.name)
    df = rename_aliases(raw)
    raw_names = list(zip(raw.columns, df.columns))
    plan = _plan(df, spec, rules)
    bit_fields = [f for f in plan.present if spec.field(f).is_bit]
    # Both joins add what holds for a whole packet.  Their tables have one short row per packet,
    # which Spark cannot tell beforehand: it would shuffle all survey rows to meet them.
    if bit_fields:
        flags = bits.vocabulary_flags(df, bit_fields)
        df = df.join(F.broadcast(flags), "packet_id", "left")
    if PROJECT_KEY in plan.output and PROJECT_KEY in rules.stamped:
        if project_keys is None:
            raise ValueError("project keys are needed to stamp ProjectKey")
        stamps = project_keys.select("packet_id", F.col("project_key").alias("_stamp_key"))
        df = df.join(F.broadcast(stamps), "packet_id", "left")
    schema = {f.name: f.dataType for f in df.schema.fields}

    typed: dict[str, Column] = {}
    failures: list[Column] = []
    failed_flags: list[Column] = []
    for name in plan.present:
        fs = spec.field(name)
        src = F.col(name)
        is_text = isinstance(schema[name], StringType)
        cell = na_to_null(src) if is_text else src
        if fs.is_bit:
            text = cell if is_text else cell.cast("string")
            value, failed = bits.bit_value(text, *bits.flag_columns(name))
            reason = "bit"
        elif fs.spark_type is None or fs.is_geometry or fs.spark_type == "string":
            typed[name] = cell
            continue
        else:
            value, failed = cast_cell(cell, schema[name], fs.spark_type)
            reason = "cast"
        typed[name] = value
        failed_flags.append(failed)
        # Arrays joined with concat stay inside whole-stage code generation,
        # unlike a higher-order filter over one array.
        failures.append(F.when(failed, F.array(F.struct(
            F.lit(name).alias("field"), src.cast("string").alias("raw_value"),
            F.lit(reason).alias("reason")))).otherwise(F.array().cast(FAILURE_TYPE)))

    out: list[Column] = [F.col("packet_id")]
    replaced = [f.name for f in spec.fields if f.is_geometry and f.name in typed]
    for name in plan.output:
        if name == rules.point_name and rules.point_from:
            x, y = rules.point_from
            if x in typed and y in typed:
                out.append(make_point(typed[x], typed[y]).alias(name))
            else:
                out.append(F.lit(None).cast(POINT_TYPE).alias(name))
            # The declared geometry text the point replaces, kept for
            # duplicate detection over every declared field.
            out += [typed[g].alias(GEOMETRY_TEXT) for g in replaced]
        elif name == PROJECT_KEY and name in rules.stamped:
            out.append(F.col("_stamp_key").alias(name))
        elif name == LOAD_DATE and name in rules.stamped:
            out.append(F.lit(loaded_on).cast("date").alias(name))
        else:
            out.append(typed[name].alias(name))
    fail_col = F.concat(*failures) if failures else F.array().cast(FAILURE_TYPE)
    any_failed = F.lit(False)
    for flag in failed_flags:
        any_failed = any_failed | flag
    raw_cols = [F.col(now).cast("string").alias(given) for given, now in raw_names
                if given != "packet_id"]
    # Raw cells are kept for rejected rows only, so good rows stay narrow.
    raw_c = F.when(any_failed, F.struct(*raw_cols)).alias("_raw")
    result = df.select(*out, fail_col.alias(FAILURES), raw_c)
    return result, plan.output


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, for a condition over columns
    that are expensive to compute.

    A plain filter would be pushed below the projection that computes those
    columns and evaluate the expressions a second time; exploding a
    one-element (or empty) array drops rows at the same point without being
    moved, so every cast runs once per cell.
    """
    marker = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", marker.alias("_keep")).drop("_keep")


def clean_rows(typed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``typed`` without failures, those that repeat within a packet once."""
    return keep_rows(typed, F.size(FAILURES) == 0).select("packet_id", *columns).dropDuplicates()


def assemble(raw: DataFrame, spec: TableSpec, loaded_on: dt.date | None,
             project_keys: DataFrame | None = None,
             rules: LoadRules | None = None) -> Assembled:
    """Assemble one survey table (see the module docstring)."""
    typed, output = type_rows(raw, spec, loaded_on, project_keys, rules)
    clean = clean_rows(typed, output)
    rejects = keep_rows(typed, F.size(FAILURES) > 0).select("packet_id", F.col("_raw").alias("raw"),
                                           F.col(FAILURES).alias("failures"))
    return Assembled(typed, clean, rejects, output)

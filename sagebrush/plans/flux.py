"""Horizontal-flux files, of which some lack columns that the table declares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sagebrush.operators import assemble as A
from sagebrush.operators.dictionary import FieldSpec, TableSpec
from sagebrush.plans.params import DEFAULT_LOADED_ON
from sagebrush.session import materialize, scratch_path
from sagebrush.sources.csv import read_csv_by_header

FLUX = "dataHorizontalFlux"
#: Columns that a table's files may lack.
OPTIONAL_COLUMNS = {FLUX: ("DateEstablished", A.PROJECT_KEY)}

FLUX_FIELDS = TableSpec(FLUX, "", tuple(
    FieldSpec(name, place, kind, None) for place, (name, kind) in enumerate(
        [("PrimaryKey", "text"), ("PlotID", "text"), ("DateEstablished", "date"), (A.PROJECT_KEY, "text")], 1)))


def read_table_files(spark: SparkSession, folder: str, spec: TableSpec, project_keys: DataFrame,
                     quarantine: str | None = None, loaded_on: dt.date = DEFAULT_LOADED_ON,
                     encoding: str = "UTF-8") -> DataFrame:
    """Typed rows of the files ``<table>.csv`` of all packets below ``folder``, repeats kept.

    A file may lack the table's :data:`OPTIONAL_COLUMNS`, which are null then; without any
    other declared column the read stops with its name.  ``ProjectKey`` is the packet's.
    Rows with a cell that fails its cast are written to ``quarantine`` with field and value.
    """
    optional = OPTIONAL_COLUMNS.get(spec.name, ())
    raw = read_csv_by_header(spark, folder, spec.field_names, file_name=f"{spec.name}.csv", encoding=encoding,
                             required=[f for f in spec.field_names if f not in optional], aliases=A.ALIASES,
                             na_tokens=False)
    typed, columns = A.type_rows(materialize(raw, spec.name), spec, loaded_on, project_keys)
    failures = F.size(A.FAILURES)
    (A.keep_rows(typed, failures > 0).select("packet_id", F.col("_raw").alias("raw"), F.col(A.FAILURES).alias("failures"))
     .write.parquet(quarantine or scratch_path(spark, f"quarantine-{spec.name}")))
    return A.keep_rows(typed, failures == 0).select("packet_id", *columns)

"""The drop-folder listing: which files each packet delivered.

A listing row is ``(packet_id, file_path, file_name, size_bytes, arrived_at,
content_sha256, header_line)``.  A path may be listed more than once (a
repeated listing or a re-delivery); the latest listing wins, ties broken by
the greatest hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagebrush.operators.dictionary import TableSpec

#: Loader-supplied fields a file may omit.
OPTIONAL_FIELDS = ("ProjectKey", "DateLoadedInDb")

#: Header names that stand for a declared field when files are checked for missing ones.
HEADER_ALIASES = {"EcologicalSiteId": "EcologicalSiteID"}

#: Survey tables a packet is expected to deliver.
EXPECTED_TABLES = ("dataHeader", "dataLPI", "dataSoilStability", "geoIndicators", "dataGap")


def is_data_file(file_name: Column) -> Column:
    """Not a workbook (``.xlsx``), database (``.ldb``) or lock (``~$``) file."""
    return ~(file_name.endswith(".xlsx") | file_name.endswith(".ldb")
             | file_name.startswith("~$"))


def file_stem(file_name: Column) -> Column:
    """File name up to its last dot (the whole name when it has none)."""
    return F.when(file_name.contains("."), F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)
                  ).otherwise(file_name)


def latest_listing(listing: DataFrame, keys: Sequence[str] = ("packet_id", "file_path")
                   ) -> DataFrame:
    """One row per path: the latest listing (ties: greatest hash), plus
    ``deliveries``, the number of listings of the path."""
    cols = [c for c in listing.columns if c not in keys]
    order = F.struct("arrived_at", "content_sha256")
    return listing.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), order).alias("_latest"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    ).select(*keys, "_latest.*", "deliveries")


def packet_manifest(listing: DataFrame) -> DataFrame:
    """Data files per packet mapped to table names, with a clash flag when two
    kept files of a packet claim one table."""
    kept = latest_listing(listing.where(is_data_file(F.col("file_name"))))
    named = kept.withColumn("table_name", file_stem(F.col("file_name")))
    clashes = (named.groupBy("packet_id", "table_name")
               .agg((F.count(F.lit(1)) > 1).alias("clash")))
    return (named.join(clashes, ["packet_id", "table_name"])
            .select("packet_id", "file_path", "table_name", "arrived_at",
                    "content_sha256", "deliveries", "clash"))


def header_fields(header_line: Column) -> Column:
    """Header names: split on commas, surrounding double quotes removed."""
    return F.transform(F.split(header_line, ","),
                       lambda s: F.regexp_replace(s, r'^"(.*)"$', "$1"))


def count_csv_fields(line: Column) -> Column:
    """Fields of a CSV line, splitting on commas outside double quotes."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def width_gate(listing: DataFrame, min_columns: int = 8) -> DataFrame:
    """Label each delivered CSV file ``accurate`` when its header line has more
    than ``min_columns`` fields, else ``inaccurate``."""
    files = latest_listing(listing).where(F.col("header_line").isNotNull())
    n = count_csv_fields(F.col("header_line"))
    return files.select("packet_id", "file_path", n.alias("columns"),
                        F.when(n > min_columns, "accurate").otherwise("inaccurate").alias("label"))


def missing_columns(listing: DataFrame, declared: DataFrame,
                    optional: Sequence[str] = OPTIONAL_FIELDS,
                    aliases: Mapping[str, str] = HEADER_ALIASES) -> DataFrame:
    """Declared fields each delivered CSV file's header line lacks.

    ``declared`` holds ``(Table, Field)`` rows of one dictionary version.
    """
    files = (latest_listing(listing).where(F.col("header_line").isNotNull())
             .withColumn("Table", file_stem(F.col("file_name"))))
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    names = F.transform(header_fields(F.col("header_line")),
                        lambda s: F.coalesce(alias_map[s], s))
    files = files.select("packet_id", "file_path", "Table", names.alias("_names"))
    fields = declared.select("Table", "Field").distinct()
    return (files.join(fields, "Table")
            .where(~F.array_contains("_names", F.col("Field")))
            .select("packet_id", "file_path", F.col("Field").alias("field"),
                    F.col("Field").isin(*optional).alias("optional")))


def table_availability(listing: DataFrame, raw_counts: DataFrame,
                       expected: Sequence[str] = EXPECTED_TABLES) -> DataFrame:
    """Per packet and expected table: delivered, rows held, available.

    ``raw_counts`` holds ``(packet_id, table_name, rows)``.
    """
    grid = (listing.select("packet_id").distinct()
            .select("packet_id", F.explode(F.array(*[F.lit(t) for t in expected]))
                    .alias("table_name")))
    present = (packet_manifest(listing).select("packet_id", "table_name").distinct()
               .withColumn("present", F.lit(True)))
    out = (grid.join(present, ["packet_id", "table_name"], "left")
           .join(raw_counts, ["packet_id", "table_name"], "left"))
    present_c = F.coalesce(F.col("present"), F.lit(False))
    rows_c = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("packet_id", "table_name", present_c.alias("present"),
                      rows_c.alias("rows"), (present_c & (rows_c > 0)).alias("available"))


def new_arrivals(listing: DataFrame, cutoff) -> DataFrame:
    """Files listed at or after ``cutoff`` that the ledger (listings before the
    cutoff) does not hold: ``new``, or ``changed`` when the path was loaded
    with another hash."""
    kept = listing.where(is_data_file(F.col("file_name")))
    before = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    ledger = kept.where(before).select("file_path", "content_sha256").distinct()
    ledger_paths = ledger.select("file_path").distinct().withColumn("_seen", F.lit(True))
    arrivals = (kept.where(~before)
                .select("packet_id", "file_path", "content_sha256").distinct()
                .join(ledger, ["file_path", "content_sha256"], "left_anti")
                .join(ledger_paths, "file_path", "left"))
    status = F.when(F.col("_seen"), "changed").otherwise("new")
    return arrivals.select("packet_id", "file_path", "content_sha256", status.alias("status"))


def packet_arrival(listing: DataFrame) -> DataFrame:
    """``(packet_id, first_arrival)``: each packet's earliest listing time."""
    return listing.groupBy("packet_id").agg(F.min("arrived_at").alias("first_arrival"))


def declared_field_rows(specs: dict[str, TableSpec]) -> list[tuple[str, str]]:
    return [(t, f) for t, s in specs.items() for f in s.field_names]

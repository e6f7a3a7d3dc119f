"""Loading packets: type, dedupe, drop orphans, check and store.

Per survey table and packet the load counts

* ``rows_read``: raw rows, repeats included;
* ``rows_rejected``: rows with a non-null, non-NA cell of a declared field
  that fails its cast or the bit rule;
* ``rows_duplicate``: of the rest, rows equal to an earlier row of the same
  packet in every typed field;
* ``rows_orphan``: of the rest, rows whose key is null or, for child tables,
  not among the packet's header keys;
* ``rows_loaded``: what remains, so the five add up.

:func:`run_load` stores the loaded rows.  Every load writes a part of its own in each
table, and last the packets it covered; a packet's rows are those of the latest load
that covered it.  So a rerun or a re-delivery replaces all of a packet's rows, also in
tables that it no longer has rows for, and a load that fails changes nothing that
:func:`stored_rows` reads.  One load at a time may write to a target.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sagebrush.functions.text import strip_control
from sagebrush.operators import assemble as A
from sagebrush.operators import integrity as I
from sagebrush.operators.dictionary import CURRENT_VERSION, TableSpec, table_specs
from sagebrush.operators.manifest import packet_arrival
from sagebrush.operators.rowid import assign_ids
from sagebrush.plans.params import DEFAULT_LOADED_AT, DEFAULT_LOADED_ON, utc_instant
from sagebrush.session import ensure_checkpoint_dir, materialize, scratch_path
from sagebrush.sources.tables import NO_RID_TABLES, path_exists
from sagebrush.zone import SURVEY_TABLES, RawZone

HEADER = "dataHeader"
PROJECTS = "tblProject"
#: Tables whose rows need a key of their own, but no plot header.
ROOT_KEYS = {HEADER: I.KEY, PROJECTS: A.PROJECT_KEY}
#: Sort key of child rows within a packet when row ids are assigned.
RID_ORDER = {
    "dataLPI": ["PrimaryKey", "LineKey", "RecKey", "PointNbr", "PointLoc", "TopCanopy",
                "Lower1", "Lower2", "SoilSurface", "HeightWoody", "HeightHerbaceous",
                "ChkboxTop", "ShowCheckbox"],
}
REPORT_COLUMNS = ["packet_id", "table_name", "rows_read", "rows_rejected",
                  "rows_duplicate", "rows_orphan", "rows_loaded"]


@dataclass
class SurveyLoad:
    """Lazy plans of one load over a raw zone."""

    zone: RawZone
    loaded_on: dt.date
    version: str = CURRENT_VERSION
    tables: tuple[str, ...] = tuple(SURVEY_TABLES)
    packets: DataFrame | None = None     # restrict to these packet ids
    _cache: dict = field(default_factory=dict)

    @cached_property
    def specs(self) -> dict[str, TableSpec]:
        return table_specs(self.zone.dictionary, self.version)

    def raw(self, table: str) -> DataFrame:
        return self.zone.survey(table) if self.packets is None else self.zone.survey_of(table, self.packets)

    @cached_property
    def project_keys(self) -> DataFrame:
        return A.packet_project_keys(self.zone.project_sheets)

    @cached_property
    def header_keys(self) -> DataFrame:
        """Per-packet keys of the raw header rows."""
        return I.header_keys(self.raw(HEADER))

    def assembled(self, table: str) -> A.Assembled:
        if table not in self._cache:
            self._cache[table] = A.assemble(self.raw(table), self.specs[table],
                                            self.loaded_on, self.project_keys)
        return self._cache[table]

    def loaded(self, table: str) -> DataFrame:
        """Rows that load: clean, deduplicated, without orphans."""
        clean = self.assembled(table).clean
        if table in ROOT_KEYS:
            return clean.where(F.col(ROOT_KEYS[table]).isNotNull())
        return clean.join(self.header_keys, ["packet_id", I.KEY], "left_semi")

    def staged(self, table: str) -> DataFrame:
        """Distinct typed rows per packet with their count ``_n``, the reject
        flag ``_rej`` (with failures and raw cells) and the orphan flag
        ``_orphan``: everything the report, the stored rows and the quarantine
        need, from one aggregation.

        Rows move once, to the other rows of their plot: these are alike and compress well,
        and the header keys are met there too.  Combining rows before they move would write
        them to disk, as few of them repeat."""
        a = self.assembled(table)
        parts = math.ceil(self.raw(table).count() / I.ROWS_PER_RANGE) or 1
        typed = a.typed.repartition(parts, "packet_id", ROOT_KEYS.get(table, I.KEY))
        rejected = F.size(A.FAILURES) > 0
        extra = [A.GEOMETRY_TEXT] if A.GEOMETRY_TEXT in a.typed.columns else []
        groups = (typed.groupBy("packet_id", *a.columns, *extra, rejected.alias("_rej"),
                                  A.FAILURES, "_raw")
                  .agg(F.count(F.lit(1)).alias("_n")))
        if table in ROOT_KEYS:
            return groups.withColumn("_orphan", F.col(ROOT_KEYS[table]).isNull())
        keys = self.header_keys.withColumn("_known", F.lit(True))
        return (groups.join(keys, ["packet_id", I.KEY], "left")
                .withColumn("_orphan", F.col("_known").isNull()).drop("_known"))

    def report(self, table: str, staged: DataFrame | None = None) -> DataFrame:
        """Per-packet counts of one table (see the module docstring)."""
        staged = self.staged(table) if staged is None else staged
        ok, orphan = ~F.col("_rej"), F.col("_orphan")
        return staged.groupBy("packet_id").agg(
            F.sum("_n").alias("rows_read"),
            F.sum(F.when(~ok, F.col("_n")).otherwise(0)).alias("rows_rejected"),
            (F.sum(F.when(ok, F.col("_n")).otherwise(0)) - F.count_if(ok)).alias("rows_duplicate"),
            F.count_if(ok & orphan).alias("rows_orphan"),
            F.count_if(ok & ~orphan).alias("rows_loaded"),
        ).select("packet_id", F.lit(table).alias("table_name"),
                 *[F.col(c).cast("bigint") for c in REPORT_COLUMNS[2:]])

    def full_report(self) -> DataFrame:
        return _union([self.report(t) for t in self.tables])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strip_text_columns(df: DataFrame) -> DataFrame:
    """Delete backslash, LF, CR and TAB from every text column."""
    return df.withColumns({f.name: strip_control(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, StringType)})


def read_stored(spark, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when there is none yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def set_schema(spark, target: str, table: str, fields: list[tuple[str, str]]) -> None:
    """Let ``table`` have exactly ``fields`` (name and type) from now on, whatever its files
    hold: further ones are null, others are not read.  No rows are written again."""
    changes = read_stored(spark, f"{target}/_schemas")
    number = 1 + (0 if changes is None else changes.agg(F.max("change_no")).first()[0])
    rows = [(table, number, position, *field) for position, field in enumerate(fields)]
    (spark.createDataFrame(rows, "table_name string, change_no bigint, position int, field string, type string")
     .coalesce(1).write.mode("append").parquet(f"{target}/_schemas"))


def schema_of(spark, target: str, table: str) -> list[tuple[str, str]] | None:
    """The fields last given to :func:`set_schema`, or None."""
    changes = read_stored(spark, f"{target}/_schemas")
    if changes is None:
        return None
    rows = changes.where(F.col("table_name") == table).collect()  # a row per field and change
    latest = max((r["change_no"] for r in rows), default=None)
    return [(r["field"], r["type"]) for r in sorted(rows, key=lambda r: r["position"])
            if r["change_no"] == latest] or None


def stored_rows(spark, target: str, table: str, folder: str | None = None,
                fields: list[tuple[str, str]] | None = None) -> DataFrame | None:
    """Rows of ``table`` under ``target`` that no later load replaced, or None before the
    first load has ended.  ``folder`` names another folder with the table's rows, such as
    ``_quarantine/<table>``.  ``fields`` reads these instead of the table's own."""
    loads = read_stored(spark, f"{target}/_loads")
    if loads is None or not path_exists(spark, f"{target}/{folder or table}"):
        return None
    live = (loads.where(F.col("table_name") == table).groupBy("packet_id")
            .agg(F.max_by("load_id", "load_no").alias("load_id")))
    fields = fields or (None if folder else schema_of(spark, target, table))
    reader = spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in fields)) if fields else spark.read
    rows = reader.parquet(f"{target}/{folder or table}")
    same = rows["packet_id"].eqNullSafe(live["packet_id"]) & (rows["load_id"] == live["load_id"])
    return rows.join(live, same, "left_semi").drop("load_id")


def load_ledger(spark, target: str) -> DataFrame:
    """Rows loaded per packet and table by the latest load of each."""
    loads = spark.read.parquet(f"{target}/_loads")
    live = loads.groupBy("packet_id", "table_name").agg(F.max_by("load_id", "load_no").alias("load_id"))
    ledger = spark.read.parquet(f"{target}/_ledger")
    same = (ledger["packet_id"].eqNullSafe(live["packet_id"]) & (ledger["table_name"] == live["table_name"])
            & (ledger["load_id"] == live["load_id"]))
    return ledger.join(live, same, "left_semi").drop("load_id")


def child_rid_order(table: str, columns: list[str]) -> list[str]:
    rest = RID_ORDER.get(table, [c for c in columns if c not in ("packet_id", "DateLoadedInDb")])
    return ["_first_arrival", "packet_id", *rest]


def with_rids(rows: DataFrame, table: str, others: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Row ids continuing from the largest id in ``others``, the stored rows of other
    packets, in packet arrival order, then ``packet_id``, then the table's sort key."""
    start = 0 if others is None else others.agg(F.max("rid")).first()[0] or 0
    ordered = rows.join(F.broadcast(arrivals.withColumnRenamed("first_arrival", "_first_arrival")),
                        "packet_id", "left")
    with_id = assign_ids(ordered, child_rid_order(table, rows.columns), start)
    return with_id.drop("_first_arrival")


def parallel(fn, items):
    """Run ``fn`` over ``items`` as concurrent Spark jobs (one thread each) and
    return the results in order.  Tables of very different sizes then share
    the executors instead of waiting for each other."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


def run_load(load: SurveyLoad, target: str, loaded_at: str) -> DataFrame:
    """Store one load under ``target`` and return its report.

    Layout: ``<target>/<table>`` (loaded rows, ``rid`` for child tables),
    ``<target>/_quarantine/<table>`` (rejected rows, raw cells, failures and
    repeat count) and ``<target>/_ledger`` (one row per packet and table), each with a
    part for every load; ``<target>/_key_checks/header_keys`` (header key violations
    over stored and new rows); ``<target>/_loads`` (the packets and tables each load
    covered), written last.  Read tables with :func:`stored_rows`.
    """
    spark = load.zone.spark
    ensure_checkpoint_dir(spark)
    arrivals = packet_arrival(load.zone.packet_files)
    load.specs  # resolve the dictionary once, before the concurrent jobs
    load_id = f"load-{uuid.uuid4().hex}"
    staged = dict(zip(load.tables, parallel(
        lambda t: materialize(strip_text_columns(load.staged(t)), f"staged-{t}"), load.tables)))
    report = _union([load.report(t, staged[t]) for t in load.tables]).checkpoint(eager=True)
    covered = arrivals if load.packets is None else load.packets
    covered = covered.select("packet_id").union(report.select("packet_id")).distinct().checkpoint(eager=True)

    def write(df: DataFrame, folder: str) -> None:
        df.write.parquet(f"{target}/{folder}/load_id={load_id}")

    def loaded(table: str) -> DataFrame:
        return (staged[table].where(~F.col("_rej") & ~F.col("_orphan"))
                .select("packet_id", *load.assembled(table).columns))

    def others(table: str) -> DataFrame | None:
        rows = stored_rows(spark, target, table)
        return None if rows is None else rows.join(covered, "packet_id", "left_anti")

    def store(table: str) -> None:
        rows = loaded(table)
        if table not in NO_RID_TABLES:
            rows = with_rids(rows, table, others(table), arrivals)
        write(rows, table)
        write(staged[table].where(F.col("_rej"))
              .select("packet_id", F.col("_raw").alias("raw"), F.col(A.FAILURES).alias("failures"),
                      F.col("_n").alias("repeats")), f"_quarantine/{table}")

    def check_header_keys() -> None:
        keys, stored = loaded(HEADER).select("packet_id", I.KEY), others(HEADER)
        if stored is not None:
            keys = keys.unionByName(stored.select("packet_id", I.KEY))
        I.check_primary_key(keys).write.mode("overwrite").parquet(f"{target}/_key_checks/header_keys")

    if HEADER in load.tables:
        check_header_keys()
    parallel(store, load.tables)
    write(report.select("packet_id", "table_name", "rows_loaded", utc_instant(loaded_at).alias("loaded_at")),
          "_ledger")
    earlier = read_stored(spark, f"{target}/_loads")
    load_no = 1 + (0 if earlier is None else earlier.agg(F.max("load_no")).first()[0] or 0)
    (covered.select("packet_id", F.explode(F.array(*map(F.lit, load.tables))).alias("table_name"),
                    F.lit(load_id).alias("load_id"), F.lit(load_no).cast("bigint").alias("load_no"))
     .write.mode("append").parquet(f"{target}/_loads"))
    return report


def load_packets(spark, root: str, loaded_on: dt.date | None = None,
                 loaded_at: str | None = None, target: str | None = None) -> DataFrame:
    """Load every packet of the raw zone under ``target`` (a new folder under
    the work root when omitted) and return the per-packet, per-table counts."""
    load = SurveyLoad(RawZone(spark, root), loaded_on or DEFAULT_LOADED_ON)
    return run_load(load, target or scratch_path(spark, "load"), loaded_at or DEFAULT_LOADED_AT)


# Reference SQL (DuckDB) of the load report, used to test the job above.

def _report_sql(table: str, typed: str, columns: str) -> str:
    if table == HEADER:
        orphan = "PrimaryKey IS NULL"
    else:
        orphan = ("NOT EXISTS (SELECT 1 FROM plot_headers h WHERE h.packet_id = g.packet_id "
                  "AND h.PrimaryKey = g.PrimaryKey)")
    return f"""SELECT packet_id, '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows_read,
        CAST(coalesce(sum(n) FILTER (WHERE rej), 0) AS BIGINT) AS rows_rejected,
        CAST(coalesce(sum(n) FILTER (WHERE NOT rej), 0) - count(*) FILTER (WHERE NOT rej) AS BIGINT) AS rows_duplicate,
        count(*) FILTER (WHERE NOT rej AND orphan) AS rows_orphan,
        count(*) FILTER (WHERE NOT rej AND NOT orphan) AS rows_loaded
    FROM (SELECT g.*, {orphan} AS orphan FROM (
            SELECT {columns}, len(failures) > 0 AS rej, count(*) AS n FROM ({typed}) t
            GROUP BY ALL) g)
    GROUP BY packet_id"""


def _load_packets_sql() -> str:
    from sagebrush.plans.cell_sql import TYPED_SQL
    columns = {
        "dataHeader": "packet_id, PrimaryKey, PlotID, ProjectKey, EcologicalSiteID, Longitude_NAD83, "
                      "Latitude_NAD83, Elevation, DateVisited, DateLoadedInDb, Notes, point, _geometry_text",
        "dataLPI": "packet_id, PrimaryKey, ProjectKey, LineKey, RecKey, PointLoc, PointNbr, TopCanopy, "
                   "Lower1, Lower2, SoilSurface, HeightWoody, HeightHerbaceous, ChkboxTop, ShowCheckbox, "
                   "DateLoadedInDb",
        "dataSoilStability": "packet_id, PrimaryKey, RecKey, Position, Line, Veg, Rating, Hydro, Notes, "
                             "DateLoadedInDb",
        "geoIndicators": "packet_id, PrimaryKey, DateVisited, BareSoilCover, TotalFoliarCover, "
                         "GapCover_200_plus, Hgt_Woody_Avg, Hgt_Herbaceous_Avg, SpeciesRichness, "
                         "DateLoadedInDb",
    }
    return " UNION ALL ".join(_report_sql(t, TYPED_SQL[t], columns[t]) for t in SURVEY_TABLES)


LOAD_PACKETS_SQL = _load_packets_sql()

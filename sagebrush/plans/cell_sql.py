"""The cell rules spelled in SQL (DuckDB), for reference queries.

The jobs run on Spark; these SQL texts restate what they compute, over the
raw-zone tables registered as views, so tests can compare the two.
"""

from sagebrush.functions.text import NA_SQL, OUTER_WS_SQL
from sagebrush.plans.params import DEFAULT_LOADED_ON

# The helpers below spell the cell rules in SQL: NA tokens, outer white
# space, number and date casts, and the per-packet bit rule.

def na(c: str) -> str:
    return f"(CASE WHEN {c} IN {NA_SQL} THEN NULL ELSE {c} END)"


def trim(c: str) -> str:
    return f"regexp_replace({c}, {OUTER_WS_SQL}, '', 'g')"


NUMBER = r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'"


def double(c: str) -> str:
    t = trim(na(c))
    return f"(CASE WHEN regexp_full_match({t}, {NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END)"


def bigint(c: str) -> str:
    t = trim(na(c))
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, {NUMBER}) AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)")


def date(c: str) -> str:
    t = trim(na(c))
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)")


def failed(raw: str, value: str) -> str:
    return f"({na(raw)} IS NOT NULL AND {value} IS NULL)"


def bit_flags(table: str, fields: list[str]) -> str:
    cols = ", ".join(
        f"coalesce(bool_or({na(f)} IN ('TRUE','FALSE')), false) AS tf_{f}, "
        f"coalesce(bool_or({na(f)} IN ('Y','N')), false) AS yn_{f}, "
        f"coalesce(bool_or({na(f)} = '0'), false) AS z_{f}" for f in fields)
    return f"SELECT packet_id, {cols} FROM {table} GROUP BY packet_id"


def bit(f: str) -> str:
    v = na(f)
    return (f"(CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN (tf_{f} OR yn_{f}) AND z_{f} AND contains({v}, '0') THEN 0 "
            f"WHEN tf_{f} AND contains({v}, 'TRUE') THEN 1 WHEN tf_{f} AND contains({v}, 'FALSE') THEN 0 "
            f"WHEN NOT tf_{f} AND yn_{f} AND contains({v}, 'Y') THEN 1 "
            f"WHEN NOT tf_{f} AND yn_{f} AND contains({v}, 'N') THEN 0 "
            f"WHEN {v} = '1' THEN 1 WHEN {v} = '0' THEN 0 END)::INTEGER")


PROJECT_KEYS = ("SELECT packet_id, arg_min_null(project_key, row_no) AS project_key "
                 "FROM project_sheets GROUP BY packet_id")
LOADED_ON = f"DATE '{DEFAULT_LOADED_ON.isoformat()}'"

# Typed rows per survey table: (select list of output columns, failure checks).
LPI_TYPED = f"""
SELECT l.packet_id, {na('PrimaryKey')} AS PrimaryKey, pk.project_key AS ProjectKey,
       {na('LineKey')} AS LineKey, {na('RecKey')} AS RecKey, {double('PointLoc')} AS PointLoc,
       {bigint('PointNbr')} AS PointNbr, {na('TopCanopy')} AS TopCanopy, {na('Lower1')} AS Lower1,
       {na('Lower2')} AS Lower2, {na('SoilSurface')} AS SoilSurface,
       {double('HeightWoody')} AS HeightWoody, {double('HeightHerbaceous')} AS HeightHerbaceous,
       {bit('ChkboxTop')} AS ChkboxTop, {bit('ShowCheckbox')} AS ShowCheckbox,
       {LOADED_ON} AS DateLoadedInDb,
       list_filter([
         CASE WHEN {failed('PointLoc', double('PointLoc'))} THEN {{'field': 'PointLoc', 'raw_value': PointLoc, 'reason': 'cast'}} END,
         CASE WHEN {failed('PointNbr', bigint('PointNbr'))} THEN {{'field': 'PointNbr', 'raw_value': PointNbr, 'reason': 'cast'}} END,
         CASE WHEN {failed('HeightWoody', double('HeightWoody'))} THEN {{'field': 'HeightWoody', 'raw_value': HeightWoody, 'reason': 'cast'}} END,
         CASE WHEN {failed('HeightHerbaceous', double('HeightHerbaceous'))} THEN {{'field': 'HeightHerbaceous', 'raw_value': HeightHerbaceous, 'reason': 'cast'}} END,
         CASE WHEN {failed('ChkboxTop', bit('ChkboxTop'))} THEN {{'field': 'ChkboxTop', 'raw_value': ChkboxTop, 'reason': 'bit'}} END,
         CASE WHEN {failed('ShowCheckbox', bit('ShowCheckbox'))} THEN {{'field': 'ShowCheckbox', 'raw_value': ShowCheckbox, 'reason': 'bit'}} END,
         CASE WHEN {failed('DateLoadedInDb', date('DateLoadedInDb'))} THEN {{'field': 'DateLoadedInDb', 'raw_value': DateLoadedInDb, 'reason': 'cast'}} END
       ], lambda x: x IS NOT NULL) AS failures
FROM lpi_points l
LEFT JOIN ({PROJECT_KEYS}) pk USING (packet_id)
LEFT JOIN ({bit_flags('lpi_points', ['ChkboxTop', 'ShowCheckbox'])}) f USING (packet_id)
"""

SOIL_TYPED = f"""
SELECT s.packet_id, {na('PrimaryKey')} AS PrimaryKey, {na('RecKey')} AS RecKey,
       {bigint('Position')} AS Position, {bigint('Line')} AS Line, {na('Veg')} AS Veg,
       {bigint('Rating')} AS Rating, {bit('Hydro')} AS Hydro, {na('Notes')} AS Notes,
       {LOADED_ON} AS DateLoadedInDb,
       list_filter([
         CASE WHEN {failed('Position', bigint('Position'))} THEN {{'field': 'Position', 'raw_value': Position, 'reason': 'cast'}} END,
         CASE WHEN {failed('Line', bigint('Line'))} THEN {{'field': 'Line', 'raw_value': Line, 'reason': 'cast'}} END,
         CASE WHEN {failed('Rating', bigint('Rating'))} THEN {{'field': 'Rating', 'raw_value': Rating, 'reason': 'cast'}} END,
         CASE WHEN {failed('Hydro', bit('Hydro'))} THEN {{'field': 'Hydro', 'raw_value': Hydro, 'reason': 'bit'}} END
       ], lambda x: x IS NOT NULL) AS failures
FROM soil_stability s
LEFT JOIN ({bit_flags('soil_stability', ['Hydro'])}) f USING (packet_id)
"""

INDICATORS_TYPED = f"""
SELECT packet_id, {na('PrimaryKey')} AS PrimaryKey, {date('DateVisited')} AS DateVisited,
       BareSoilCover, TotalFoliarCover, GapCover_200_plus, Hgt_Woody_Avg, Hgt_Herbaceous_Avg,
       SpeciesRichness, {LOADED_ON} AS DateLoadedInDb,
       list_filter([
         CASE WHEN {failed('DateVisited', date('DateVisited'))} THEN {{'field': 'DateVisited', 'raw_value': DateVisited, 'reason': 'cast'}} END
       ], lambda x: x IS NOT NULL) AS failures
FROM indicator_rows
"""

HEADERS_TYPED = f"""
SELECT h.packet_id, {na('PrimaryKey')} AS PrimaryKey, {na('PlotID')} AS PlotID,
       pk.project_key AS ProjectKey, {na('EcologicalSiteId')} AS EcologicalSiteID,
       Longitude_NAD83, Latitude_NAD83, Elevation, {date('DateVisited')} AS DateVisited,
       {LOADED_ON} AS DateLoadedInDb, {na('Notes')} AS Notes,
       CASE WHEN Longitude_NAD83 IS NOT NULL AND Latitude_NAD83 IS NOT NULL
            THEN {{'x': Longitude_NAD83, 'y': Latitude_NAD83, 'srid': 4326::INTEGER}} END AS point,
       {na('wkb_geometry')} AS _geometry_text,
       list_filter([
         CASE WHEN {failed('DateVisited', date('DateVisited'))} THEN {{'field': 'DateVisited', 'raw_value': DateVisited, 'reason': 'cast'}} END,
         CASE WHEN {failed('DateLoadedInDb', date('DateLoadedInDb'))} THEN {{'field': 'DateLoadedInDb', 'raw_value': DateLoadedInDb, 'reason': 'cast'}} END
       ], lambda x: x IS NOT NULL) AS failures
FROM plot_headers h LEFT JOIN ({PROJECT_KEYS}) pk USING (packet_id)
"""

TYPED_SQL = {"dataHeader": HEADERS_TYPED, "dataLPI": LPI_TYPED,
             "dataSoilStability": SOIL_TYPED, "geoIndicators": INDICATORS_TYPED}



"""The raw zone: survey deliveries as landed tables.

The drop-folder listing, the project sheets, the raw survey tables (cells as
text, as the CSV reader gets them, plus ``packet_id``), the data dictionary
rows and the fixed reference layers are stored as Parquet tables under one
folder, one ``<name>.parquet`` each.  :class:`RawZone` reads them and maps
survey tables to their data-dictionary names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Landed survey table for each data-dictionary table name.
SURVEY_TABLES = {
    "dataHeader": "plot_headers",
    "dataLPI": "lpi_points",
    "dataSoilStability": "soil_stability",
    "geoIndicators": "indicator_rows",
}

#: Child tables: every survey table except the plot header.
CHILD_TABLES = ("dataLPI", "dataSoilStability", "geoIndicators")

#: Polygon layers used for enrichment, by layer label.
POLYGON_LAYERS = {
    "state": "state_areas",
    "mlra": "mlra_areas",
    "ecoregion": "eco_regions",
}


@dataclass(frozen=True)
class RawZone:
    """Reader for a raw-zone folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def survey(self, dictionary_name: str) -> DataFrame:
        """Raw rows of a survey table, by its data-dictionary name."""
        return self.table(SURVEY_TABLES[dictionary_name])

    def survey_of(self, dictionary_name: str, packets: DataFrame) -> DataFrame:
        """Raw rows of a survey table that belong to ``packets``."""
        return self.survey(dictionary_name).join(packets.select("packet_id").distinct(), "packet_id", "left_semi")

    @property
    def packet_files(self) -> DataFrame:
        return self.table("packet_files")

    @property
    def project_sheets(self) -> DataFrame:
        return self.table("project_sheets")

    @property
    def dictionary(self) -> DataFrame:
        return self.table("dictionary_rows")

    def layer(self, label: str) -> DataFrame:
        return self.table(POLYGON_LAYERS[label])


@dataclass(frozen=True)
class PacketZone(RawZone):
    """A raw zone whose survey tables also lie in ``stored``, dealt into folders by packet, so
    that a load of a few packets reads only the folders that hold them."""

    stored: str = ""
    folders: int = 16

    def _folder(self) -> Column:
        return F.pmod(F.xxhash64("packet_id"), F.lit(self.folders)).cast("int")

    def store(self) -> PacketZone:
        """Write the survey tables of ``root`` to ``stored``."""
        for name in SURVEY_TABLES:
            # A range may split a folder, as one packet can hold much of a table.
            (super().survey(name).withColumn("folder", self._folder())
             .repartitionByRange("folder", "packet_id", "PrimaryKey")
             .write.partitionBy("folder").parquet(f"{self.stored}/{name}"))
        return self

    def survey(self, dictionary_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.stored}/{dictionary_name}").drop("folder")

    def survey_of(self, dictionary_name: str, packets: DataFrame) -> DataFrame:
        packets = packets.select("packet_id").distinct()
        # At most as many numbers as there are folders; they reach the scan as its partitions.
        folders = [r[0] for r in packets.select(self._folder()).distinct().collect()]
        rows = self.spark.read.parquet(f"{self.stored}/{dictionary_name}").where(F.col("folder").isin(folders))
        return rows.drop("folder").join(packets, "packet_id", "left_semi")


@dataclass(frozen=True)
class SuppliedZone(RawZone):
    """A raw zone of which some tables are given as rows: ``surveys`` by dictionary name, which
    may hold further tables than the folder, the file ``listing`` and the data dictionary."""

    surveys: Mapping[str, DataFrame] = field(default_factory=dict)
    listing: DataFrame | None = None
    dictionary_rows: DataFrame | None = None

    def survey(self, dictionary_name: str) -> DataFrame:
        given = self.surveys.get(dictionary_name)
        return super().survey(dictionary_name) if given is None else given

    @property
    def packet_files(self) -> DataFrame:
        return super().packet_files if self.listing is None else self.listing

    @property
    def dictionary(self) -> DataFrame:
        return super().dictionary if self.dictionary_rows is None else self.dictionary_rows

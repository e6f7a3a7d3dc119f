"""sagebrush: load, validate and enrich field-survey deliveries with Spark.

A delivery (a *packet*) is a folder holding a project workbook and one CSV
file per survey table.  A data dictionary names each table's fields and
types.  The library types and cleans every table by that dictionary, removes
repeated and orphaned rows, checks keys and widths, tags plot locations with
the polygons and raster cells they fall in, and appends the results to
stored tables, in batch or as new files arrive.

Every operator takes and returns Spark DataFrames, so many packets are
processed in one plan, keyed by ``packet_id``.
"""

__version__ = "0.1.0"

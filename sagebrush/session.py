"""Session settings and shared work folders.

Jobs write intermediate tables (staged rows, checkpoints, stored targets of
the query helpers) under one shared root: the session's checkpoint folder
(``spark.checkpoint.dir``).  On a cluster that folder is a shared file
system named by the cluster configuration; it is read from the session, and
only set here when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every sagebrush job relies on: adaptive execution (runtime
#: re-planning, skewed-join splitting, partition coalescing), UTC session time,
#: no web UI and no console progress bar.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "sagebrush",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        current = None
    return current


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one if it is unset.

    When unset, the folder becomes ``<spark.sql.warehouse.dir>/_checkpoints``,
    which on a cluster is shared storage as well.
    """
    current = _checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the job writes for itself."""
    root = ensure_checkpoint_dir(spark)
    # getCheckpointDir() returns a per-application sub-folder; keep writing
    # beside it so the folder name stays readable.
    return f"{root}/sagebrush"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as a Parquet table under the work root and read it back.

    This cuts the lineage like a checkpoint: later jobs (and retries after a
    lost executor) read the written table instead of recomputing the plan.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

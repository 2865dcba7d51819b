"""Spark session with the settings the reports rely on.

Timestamps in the inputs carry no zone, so the session zone is pinned to UTC.
AQE is on so that shuffle partition counts follow the data and skewed join
partitions get split at run time. On a cluster, the builder's existing
settings win: nothing here overrides a value that is already set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "fleetlens", **conf: str) -> SparkSession:
    """Return a session; settings given here or already present are kept."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    ``spark.checkpoint.dir`` is fixed when the application starts; a folder
    registered later with ``setCheckpointDir`` also counts. ``fallback`` is
    only registered when the session has neither, as in local tests.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered
    if fallback:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return None


def lineage_cut(spark: SparkSession):
    """``DataFrame -> DataFrame`` that materialises into the shared checkpoint folder, or None without one.

    Iterative jobs apply it once per round so that the plan of round r does
    not contain every earlier round; the data is written to reliable storage,
    so a lost executor does not force recomputing earlier rounds.
    """
    if checkpoint_dir(spark) is None:
        return None
    return lambda df: df.checkpoint(eager=True)


STORE_SETTING = "spark.fleetlens.store.dir"


def store_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of the output table ``name`` in the shared store.

    ``source`` (the input folder) adds a short digest of its path, so outputs
    and stream checkpoints of different inputs never mix.

    The store is ``spark.fleetlens.store.dir`` when set, else a ``store``
    folder under the shared checkpoint folder. Only a local session (master
    ``local[...]``) that names neither gets a fresh folder of its own; on a
    cluster a machine-local folder would not be shared, so that is an error.
    """
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        folder = checkpoint_dir(spark)
        if folder is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set spark.checkpoint.dir or {STORE_SETTING} to a folder shared by the cluster")
            import tempfile

            folder = checkpoint_dir(spark, fallback=tempfile.mkdtemp(prefix="fleetlens-ckpt-"))
        root = f"{folder.rstrip('/')}/store"
    if source is not None:
        import hashlib

        name = f"{name}/src-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{root.rstrip('/')}/{name}"

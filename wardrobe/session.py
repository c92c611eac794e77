"""Session helpers: building a local session and locating shared work space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "wardrobe"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wardrobe")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is. Only when it is unset (a local run) is a fresh folder created and set.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        root = current.rsplit("/", 1)[0]
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name shared storage on a cluster; it is unset"
        )
    root = tempfile.mkdtemp(prefix="wardrobe-ckpt-")
    sc.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        pass  # a core setting may be read-only at runtime; the context has it
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint space for tables a job writes."""
    return os.path.join(ensure_checkpoint_dir(spark), WORK_SUBDIR, *parts)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work space for one run."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Workers do not share the driver's ``sys.path``; when the package is not
    installed on the cluster, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_wardrobe_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="wardrobe-pkg-")
    archive = os.path.join(out_dir, "wardrobe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._wardrobe_shipped = True

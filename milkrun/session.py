"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "milkrun") -> SparkSession:
    """A session tuned for the warehouse jobs: adaptive execution on, UI off, UTC."""
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Quantile sketches per year and platform fit in memory well beyond the default of 128 groups.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "1024")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Clusters must set it to shared storage. Only a local-mode session that
    left it unset gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="milkrun-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df, purpose: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but leaves a plain file scan,
    which later plans can prune and filter like any table.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_all(frames: dict, purpose: str = "stage", parallel: int = 8) -> dict:
    """Stage several independent frames at once; Spark runs the jobs side by side."""
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(parallel, len(frames))) as pool:
        futures = {name: pool.submit(stage, df, f"{purpose}-{name}") for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def run_all(actions: list, parallel: int = 8) -> list:
    """Run independent driver-side actions (writes, counts) concurrently and return their results."""
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(parallel, len(actions))) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]

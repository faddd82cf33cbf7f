"""Spark session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Bytes of a generated method that the JVM still compiles; it interprets longer ones, some ten times slower.
COMPILED_METHOD_BYTES = 8_000


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let ``spark`` split up generated methods that the JVM wouldn't compile, unless it has a limit of its own.

    Wide projections with many dictionary lookups and tree ensembles are such methods.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES))


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "creditrisk") -> SparkSession:
    """Create (or reuse) a session tuned for the jobs in this library.

    Adaptive execution stays on so that joins against small lookup tables become broadcasts
    at run time and skewed shuffle partitions (one hot category) are split. Generated methods
    above HotSpot's 8,000-byte JIT limit would run interpreted (wide projections with many
    dictionary lookups, tree ensembles compiled to one expression, aggregates over every
    column); with the limit set, Spark runs those stages without whole-stage codegen instead.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("CREDITRISK_DRIVER_MEMORY", "16g"))
    )
    if master:  # else as spark-submit has it
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster configures (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local session without one gets a fresh scratch folder;
    on a cluster a missing setting is an error, since executors need a shared path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="creditrisk-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint root for a table written by a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"


def resumable_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a job that continues between runs keeps its output: the same for the same source.

    Below ``spark.checkpoint.dir`` itself, since Spark gives each session a folder of its own
    there; a local session without that setting continues within the session only.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/resumable/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python code on executors (``mapInPandas``) reference functions of this
    package; like ``--py-files``, the package is zipped on the driver and distributed by
    Spark with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="creditrisk-pyfiles-")
    archive = os.path.join(folder, "creditrisk.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("creditrisk", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

"""Session settings and the shared scratch area.

Jobs that must cut lineage or stage intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only a local session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every curveworks session wants: adaptive execution re-plans joins
# and partition counts from runtime sizes, skew splitting is on, and time
# stamps are naive wall-clock values.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# For writes of very many files: every task moves its own files into place,
# where otherwise the driver moves all of them, one by one, when the write ends.
# Only for folders that nobody reads before the write has ended.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def build_session(master: str | None = None, app_name: str = "curveworks", **conf) -> SparkSession:
    """A session with the settings above; ``conf`` adds or overrides any."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staging")
        root = tempfile.mkdtemp(prefix="curveworks-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/curveworks/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system."""
    fs, make = file_system(spark, path)
    return bool(fs.exists(make(path)))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the curveworks package importable on the executors.

    Steps that run Python in the executors call this first. The package is
    zipped once per Spark application and registered with ``addPyFile``,
    which serves it to every executor, including ones that join later.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="curveworks-pkg-")
    archive = os.path.join(out_dir, "curveworks.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.join("curveworks", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread(df, key: str):
    """Spread a parse-heavy table scan over every core before the parse.

    A scan yields one task per file split, so a few large files (or a
    single row group) would parse on one core. When the scan has fewer
    partitions than the cluster's default parallelism, it is hash-
    partitioned by ``key`` into that many; a wide scan is left alone, so on
    a large cluster nothing moves. Meant for plain scans (counting the
    partitions of a plan with exchanges would run them).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df

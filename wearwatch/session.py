"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or model bundles put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor can reach. Only a local-mode session without that setting
gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "wearwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (session conf or the context's checkpoint folder).
    When it is unset and the master is local, uses a per-user folder under the system
    temporary directory (stable across local sessions, so stored models are found again);
    on a cluster an unset value is an error, because a node-local folder would lose data
    with the node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = os.path.join(tempfile.gettempdir(), f"wearwatch-work-{os.getuid()}")
    os.makedirs(root, exist_ok=True)
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the checkpoint root; ``fresh`` adds a unique run folder."""
    root = checkpoint_root(spark)
    pieces = [root, "wearwatch", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works for any scheme."""
    if is_local_path(path):
        return os.path.exists(local_fs_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per
    SparkContext, so that tasks can run its functions."""
    with _SHIPPING:
        sc = spark.sparkContext
        if id(sc) in _SHIPPED:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="wearwatch-pkg-")
        archive = os.path.join(folder, "wearwatch.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(pkg):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        sc.addPyFile(archive)
        _SHIPPED.add(id(sc))

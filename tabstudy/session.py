"""Session helpers: a tuned SparkSession and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "tabstudy", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off.

    Adaptive execution re-plans joins and shuffle sizes from runtime statistics, which
    turns joins against small dictionaries into broadcasts and splits skewed partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the cluster for checkpoints and written tables.

    It is the folder named in ``spark.checkpoint.dir``, so a later application finds what an
    earlier one wrote.  Without that setting it is the session's checkpoint folder, which only
    a local-mode session gets made for it, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabstudy-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return (configured or sc.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root for one job's outputs and progress.

    Two calls with the same parts get the same folder, so a resumable job called again continues from what is already written there.
    """
    return "/".join([shared_root(spark), "tabstudy"] + [p.strip("/") for p in parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root, for outputs read lazily afterwards."""
    return run_dir(spark, *parts, uuid.uuid4().hex[:12])


def input_key(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """A name for the present content of a folder's tables.

    It changes when any of their files is added, removed or replaced, judging by path, size
    and time of change; no file is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{folder.rstrip('/')}/{t}.parquet" for t in tables])
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{folder.rstrip('/')} {found[0]} {found[1]}".encode()).hexdigest()[:20]


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end and left its success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)

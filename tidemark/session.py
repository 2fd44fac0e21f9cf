"""Session settings and shared storage locations.

Every job in this package reads and writes naive UTC times, so the session time
zone must be UTC. Jobs that write intermediate state (stream checkpoints, merged
state versions, exported files) put it under the folder the cluster names in
``spark.checkpoint.dir``; a local session without that setting gets a private
folder, because a local session has only one machine anyway.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_session(spark: SparkSession) -> SparkSession:
    """Set what all jobs here assume: UTC as the session time zone, and JSON objects
    that may repeat a key (the last one counts)."""
    for key, value in (
        ("spark.sql.session.timeZone", "UTC"),
        ("spark.sql.variant.allowDuplicateKeys", "true"),
    ):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the folder already given to
    ``SparkContext.setCheckpointDir``). A local session with neither gets one
    private folder per application, registered as its checkpoint folder so that
    ``DataFrame.checkpoint()`` works too. A cluster session with neither is an
    error: a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    root = root or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs keep stream "
                "checkpoints and state versions there"
            )
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="tidemark-")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path unique to one run of one job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

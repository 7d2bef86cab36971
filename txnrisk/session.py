"""Where jobs keep their outputs and checkpoints.

Jobs never invent a machine-local folder.  Written tables go below the
output root, which is, in order of preference:

1. the runtime setting ``spark.txnrisk.output.dir``;
2. ``<spark.checkpoint.dir>/txnrisk`` -- the shared folder the cluster names
   for reliable checkpoints.

Either must point at storage every executor can reach (HDFS, object store,
or a shared mount).  Only a session in local mode, where all work is done on
one machine, gets a temporary folder when neither is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.txnrisk.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's reliable checkpoint folder, as configured on the session."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf and spark.sparkContext.master.startswith("local["):
        conf = tempfile.mkdtemp(prefix="txnrisk-")
    if not conf:
        raise RuntimeError(
            "No checkpoint folder configured: set spark.checkpoint.dir to shared storage"
        )
    spark.sparkContext.setCheckpointDir(conf)
    return conf


def output_root(spark: SparkSession) -> str:
    """Root folder below which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/txnrisk"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the output root."""
    return "/".join([output_root(spark), *parts])


def source_id(data_dir: str) -> str:
    """Short stable id of an input folder, to keep outputs of different sources apart."""
    import hashlib

    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]

"""Where written tables live when the caller names no folder.

On a cluster that is the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session with no such setting gets a fresh scratch folder of its own, registered as its checkpoint
folder so that later checkpoints land there too.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new scratch folder only for a local
    session that has none."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; on a cluster it must name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="starlayer-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def lake_root(spark: SparkSession, source_root: str) -> str:
    """Stable lake folder for one set of raw sources, which holds the runs over them."""
    source = source_root if "://" in source_root else os.path.abspath(source_root)
    return f"{shared_dir(spark)}/starlayer/lake-{_digest(source)}"


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one step."""
    return f"{shared_dir(spark)}/starlayer/{purpose}-{uuid.uuid4().hex[:12]}"

"""Where jobs write: a shared work folder, fresh per run.

Jobs that write (ingests, merges, streams) place their output under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Each run takes a new sub-folder, so a rerun never reads and overwrites
the same path, and nothing that another run made is ever removed.

When ``spark.checkpoint.dir`` is unset and Spark runs in local mode (tests,
a laptop), a fresh folder under the system temporary directory is taken and
set as the checkpoint folder.  On a cluster an unset value is an error: a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CONF_KEY, None) or sc.getConf().get(CONF_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CONF_KEY} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of ``label``."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex}")

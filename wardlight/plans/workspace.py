"""Where jobs keep the tables and models they store.

Stored tables, models, exports and stream state live under the shared folder the
cluster names in ``spark.checkpoint.dir``: executors can be lost at any time, so
nothing durable goes to a machine-local folder.  Only a local-mode session
without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="wardlight-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def workspace(spark: SparkSession, folder: str) -> str:
    """Folder for everything derived from the extract at ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(system.makeQualified(path).toString().encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "wardlight", f"{os.path.basename(os.path.normpath(folder))}-{tag}")

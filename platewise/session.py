"""Session settings and the shared scratch location.

Jobs that must materialise intermediate data (reliable checkpoints, stream
checkpoints, result folders of a run) put it under the cluster's shared
checkpoint folder, read from ``spark.checkpoint.dir``.  Every run takes a
fresh, uniquely named sub-folder so concurrent or repeated runs never touch
each other's files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse (the
    session's shared table location) is registered as the checkpoint folder
    and used from then on.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if is_machine_local(warehouse, spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share; "
                f"{warehouse} is local to each machine"
            )
        root = f"{warehouse}/_platewise_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def is_machine_local(path: str, master: str) -> bool:
    """Whether ``path`` means another folder on each machine of a cluster."""
    return not master.startswith("local") and (path.startswith("file:") or "://" not in path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder with the SparkContext for ``checkpoint()``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder path for one run of one job."""
    return f"{checkpoint_root(spark)}/platewise/{label}-{uuid.uuid4().hex}"

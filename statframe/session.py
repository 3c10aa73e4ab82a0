"""Where jobs keep their output tables and checkpoints.

Both locations come from the session's configuration so that a cluster can
point them at shared storage:

* ``spark.statframe.tablesDir`` - root folder of written tables; defaults to
  ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir`` - reliable checkpoints and intermediate tables;
  defaults to ``<tables root>/_checkpoints`` when the session has none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

TABLES_DIR_CONF = "spark.statframe.tablesDir"


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{tables_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{tables_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping any configured folder."""
    checkpoint_root(spark)


def _digest(*identity: str) -> str:
    return hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]


def keyed_table_path(spark: SparkSession, name: str, *identity: str) -> str:
    """Table folder ``<root>/<name>-<digest of identity>``.

    Streaming jobs key their output by what they read, so two sources never
    share (and never resume into) one output table.
    """
    return f"{tables_root(spark)}/{name}-{_digest(*identity)}"

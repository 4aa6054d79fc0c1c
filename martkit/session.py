"""Session helpers: the checkpoint folder and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "martkit.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the table store.

    ``martkit.warehouse.dir`` when the session sets it, otherwise a folder
    under ``spark.sql.warehouse.dir``, which a cluster points at shared
    storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martkit"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is always used as is. Without one, a folder inside the table store is
    taken, so checkpoints live on the same storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder.

    Used before a table is overwritten with data derived from itself, and to
    keep iterative plans short. The checkpoint survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

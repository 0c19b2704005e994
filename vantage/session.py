"""Session helpers: where a job may write its scratch and intermediate data.

Jobs never pick a machine-local folder on their own. Intermediate tables and
checkpoints go below the shared folder the cluster names in
``spark.checkpoint.dir``; callers (and tests) set that option only when the
cluster has not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured.

    ``spark.checkpoint.dir`` is a core setting that a running session may not
    change, so a missing one is supplied through the SparkContext instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for job output below the shared checkpoint folder.

    The folder is the same for every application that uses the checkpoint folder, so a
    restarted stream finds its progress and a daily job finds the table it adds to.
    """
    return "/".join([checkpoint_root(spark), "vantage-work", *parts])


def ship_code_with_tasks() -> None:
    """Send this package's Python functions to executors by value.

    Pandas functions run in executor Python workers. When the package is not
    installed there (or shipped with ``--py-files``), pickling its functions
    by value lets the workers run them without importing the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

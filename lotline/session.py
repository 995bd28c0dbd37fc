"""Where jobs put the tables they write along the way.

Intermediate tables and checkpoints go below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can reach
and which survives the loss of an executor.  A local session without one
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="lotline-checkpoints-")
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's outputs below the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lotline-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back.

    Spark then knows its size, computes it once and outlives lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(jobs: list[Callable[[], T]], most: int = 4) -> list[T]:
    """The results of independent jobs, ``most`` of them running at a time, so that one's last tasks leave no core idle."""
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(lambda job: job(), jobs))


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str) -> None:
    """Make a Python package importable in the session's Python workers.

    Code that runs in Python workers (a Python data source) must be
    importable there.  A cluster normally has the package installed; when it
    is not, the package is zipped once per session into a new folder and
    added with ``addPyFile``.
    """
    import importlib
    import os
    import zipfile

    key = (spark.sparkContext.applicationId, package)
    if key in _SHIPPED:
        return
    mod = importlib.import_module(package)
    pkg_dir = os.path.dirname(os.path.abspath(mod.__file__))
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="lotline-py-"), f"{package.replace('.', '_')}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dp, _, files in os.walk(pkg_dir):
            if "__pycache__" in dp:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dp, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)

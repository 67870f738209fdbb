"""Where jobs keep intermediate tables, checkpoints and stream state.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so
every executor and a restarted driver see the same files.  A folder is made
up only for a local-mode session that names none (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set for local sessions lacking one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="driftwood-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as folder ``root/batch_id=N``; a replay of N replaces only its own folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``, in order; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()) if fs.exists(path) else []


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the ``batch_id=N`` folders under ``root`` whose write completed, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [name for name in subfolders(spark, root) if name.startswith("batch_id=")]
    return sorted(int(name.split("=", 1)[1]) for name in names if fs.exists(path(f"{root}/{name}/_SUCCESS")))


def read_all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every completed batch folder (an empty frame of ``schema`` if none)."""
    batches = complete_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch_id={b}" for b in batches])


def read_latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest completed batch folder (an empty frame of ``schema`` if none)."""
    batches = complete_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={batches[-1]}")

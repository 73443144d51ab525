"""Table access and the shared work folder.

Tables are Parquet datasets laid out as ``<base_dir>/<name>.parquet``. Jobs
that persist intermediate results (the photo catalog, prepared datasets,
stream state) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def table_state(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """Number of files, bytes and modification time of tables; it changes when files are added or replaced."""
    state = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        held = store.getContentSummary(path)
        state.append((held.getFileCount(), held.getLength(), store.getFileStatus(path).getModificationTime()))
    return tuple(state)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context); never a machine-local default, since every executor must see it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_tables(tables: dict, fmt: str = "parquet", parallelism: int = 4) -> None:
    """Write independent DataFrames (``{path: df}``) as concurrent Spark jobs.

    Small report tables finish faster side by side than one after another;
    each path must be new.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        path, df = item
        getattr(df.write, fmt)(path)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, tables.items()))

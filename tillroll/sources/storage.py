"""Where jobs keep the tables they write, and reading tables from a folder.

Written tables go under the session's reliable checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster is shared storage every executor can reach. Each run takes a fresh
sub-folder so that runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import LINE_SCHEMA


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured and the session runs in local mode (one machine,
    so its disk is the shared storage), a fresh temporary folder is set as
    the checkpoint folder. On a cluster an unset folder is an error: a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (shared storage) "
            "or call SparkContext.setCheckpointDir before running this job"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{shared_folder(spark)}/tillroll/{name}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold for a while; what was set before holds again afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a fresh run folder and read from there by all later steps."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines stored as Parquet, with the declared column types."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def numbered_folders(spark: SparkSession, folder: str, prefix: str) -> dict[int, bool]:
    """Numbers of the sub-folders ``<prefix><number>``, and whether each was written to the end."""
    if not path_exists(spark, folder):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {
        int(st.getPath().getName().removeprefix(prefix)): fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)

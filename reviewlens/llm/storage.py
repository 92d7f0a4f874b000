"""Tables of a corpus folder, and intermediate tables on the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import fresh_path, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back, so later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def little_disk(spark: SparkSession) -> Iterator[None]:
    """Tables written in this context are packed well, and the shuffle files of each are removed
    as soon as it is written. For steps that are run once."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small table kept as a checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

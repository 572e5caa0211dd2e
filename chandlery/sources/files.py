"""Path and small-file utilities for any Hadoop-compatible file system."""

import json
import time
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories matching a glob pattern, relative to `directory`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Concatenate in the JVM: one Py4J call per path would take longer than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    uris = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
        .split("\0")
    )
    return sorted("/".join(uri.split("/")[-1 - pattern.count("/") :]) for uri in uris)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory at `path` if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for doubles, as prices and volumes have high cardinality."""
    double_cols = [name for name, sql_type in df.dtypes if sql_type == "double"]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_cols}
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(
        spark, temp_path := f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename_to_final(spark, temp_path, path)


def rename_to_final(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a temporary file or directory to its final `path`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def set_ordered_mtimes(spark: SparkSession, directory: str, pattern: str) -> None:
    """Set the modification times of matching files one millisecond apart in name order, starting from now."""
    for mtime_ms, name in enumerate(
        glob_paths(spark, directory, pattern), start=time.time_ns() // 1_000_000
    ):
        fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)


def read_latest_manifest(spark: SparkSession, directory: str) -> dict:
    """Return the highest-numbered JSON manifest in `directory`, or an empty dict if there is none."""
    names = glob_paths(spark, directory, "*.json")
    return json.loads(read_text(spark, f"{directory}/{names[-1]}")) if names else {}


def write_manifest(spark: SparkSession, directory: str, manifest: dict) -> None:
    """Write `manifest` to a JSON file named after its `number`. If two jobs write the same number, one fails."""
    write_text(
        spark, f"{directory}/{manifest['number']:012d}.json", json.dumps(manifest)
    )

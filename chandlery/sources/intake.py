"""Tracks which landed files the lake has ingested, so incremental loads read only new files."""

from pyspark.sql import DataFrame

from chandlery.sources.files import exists
from chandlery.sources.lake import Lake
from chandlery.sources.landing import list_landed_files, read_landed


class IncrementalFiles:
    """The new or modified files of input `name`, or all of its files if `all_files` is set.

    A load reads the files and checkpoints them on success; if it fails in between, the next run repeats its upserts.
    Another consumer of the input, or a rebuilt table, uses a separate checkpoint, identified by `edition`.
    """

    def __init__(
        self,
        lake: Lake,
        data_dir: str,
        name: str,
        edition: int | str = 0,
        all_files: bool = False,
    ):
        self._lake = lake
        self._data_dir = data_dir
        self._name = name
        files = list_landed_files(lake.spark, data_dir, name)
        if not all_files and exists(lake.spark, self._folder(edition)):
            ingested_files = lake.spark.read.schema(files.schema).parquet(
                self._folder(edition)
            )
            files = files.join(ingested_files, files.columns, "left_anti")
        self._files = files.toArrow()

    def __bool__(self) -> bool:
        return len(self._files) > 0

    def read(self) -> DataFrame:
        """Read the selected files."""
        return read_landed(
            self._lake.spark,
            self._data_dir,
            self._name,
            self._files["path"].to_pylist(),
        )

    def record(self, edition: int | str = 0) -> None:
        """Mark the selected files as ingested."""
        if self:
            files = self._lake.spark.createDataFrame(self._files)
            files.coalesce(1).write.parquet(self._folder(edition), mode="append")

    def _folder(self, edition: int | str) -> str:
        return f"{self._lake.root}/intake/{self._name}/{edition}"

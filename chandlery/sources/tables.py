"""Partitioned Parquet tables with idempotent writes that leave the table unchanged on failure.

Rows are stored in `load_id=...` directories, and a small commit manifest records which of them are active. A rebuild
writes to the inactive one of two base directories and then commits it. Smaller changes use Spark's dynamic partition
overwrite, which stages new files and swaps them in once the job succeeds, so a job can read the partitions it replaces.
"""

import hashlib
import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from chandlery.operators.picking import latest_per_key
from chandlery.sources.files import (
    write_manifest,
    exists,
    read_latest_manifest,
    glob_paths,
    parquet_writer,
    read_text,
    write_text,
)

BASE = "base"
SECTION = "load_section"
_COMPLETION_MARKER = "_complete.json"

# Each key range is sorted by one task. Ranges shrink to use idle cores, down to a minimum that avoids small files.
ROWS_PER_RANGE = 250_000
_MIN_ROWS_PER_RANGE = 10_000
_SAMPLE_FRACTION = 0.002


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table.

    `partitions` maps each partition column to the SQL expression that derives it. Partition values must be path-safe
    and, for upserted tables, determined by `key`. Files are sorted by `key`. Deduplication keeps the row with the
    highest `version` (a list of SQL expressions) per key. Rows with a `sequence` number are first deduplicated among
    themselves by that number. In a `clustered` table each file covers a narrow key range, at the cost of two sampling
    passes per write to find the ranges.
    """

    folder: str
    columns: str
    partitions: Mapping[str, str]
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    sequence: str | None = None
    clustered: bool = False


@dataclass(frozen=True)
class Commit:
    """The state of a table after a batch job.

    `loads` lists the base load and the loads created by compaction. `folded` maps each stream to its last compacted
    batch, and `changed_in` maps each partition to the last commit that changed it. For a derived table, `built_from`
    holds the `revisions` of its source.
    """

    number: int = 0
    rebuilds: int = 0
    loads: Sequence[str] = (f"{BASE}0",)
    folded: Mapping[str, str] = field(default_factory=dict)
    changed_in: Mapping[str, int] = field(default_factory=dict)
    built_from: Mapping[str, str] | None = None


class Table:
    """A table written by one batch job at a time."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.folder}"
        self.commits_path = f"{root}/commits/{layout.folder}"
        self._stored_columns = layout.columns
        self._derived = dict(layout.partitions)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.layout.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        """The declared schema plus internal columns."""
        return StructType.fromDDL(self._stored_columns)

    def create(self) -> None:
        """Create an empty table and save its schema. If the table exists, validate its schema instead."""
        schema_path = f"{self.path}/_schema.json"
        schema_json = self.stored_schema.json()
        if not exists(self.spark, schema_path):
            self.commit()
            write_text(self.spark, schema_path, schema_json)
        elif read_text(self.spark, schema_path) != schema_json:
            raise ValueError(
                f"{self.path} was created with other columns than are declared now"
            )

    def head(self) -> Commit:
        """Return the latest commit."""
        return Commit(**read_latest_manifest(self.spark, self.commits_path))

    def commit(self, changed: Collection[str] = (), **updates) -> None:
        """Write a commit that records the `changed` partitions and applies `updates` to the table state."""
        head = replace(self.head(), **updates)
        number = head.number + 1
        head = replace(
            head,
            number=number,
            changed_in={**head.changed_in, **dict.fromkeys(changed, number)},
        )
        write_manifest(self.spark, self.commits_path, asdict(head))

    def revisions(self) -> dict[str, str]:
        """Return a revision token per partition that changes whenever its rows may have changed."""
        return {
            partition: str(number)
            for partition, number in self.head().changed_in.items()
        }

    def is_empty(self) -> bool:
        """Return whether no rows have been written."""
        return not self.revisions()

    def read(
        self, where: Column | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table. `where` may filter on key and partition columns; `partitions` prunes the file listing."""
        return self._scan(self.head().loads, partitions, where).select(
            *self.schema.names
        )

    def last_partition(self) -> DataFrame:
        """Read the partition whose name sorts last, which is the latest one in a time-partitioned table."""
        # An in-progress upsert may have committed partitions that have no files yet.
        for partition in sorted(self.revisions(), reverse=True):
            if (df := self.read(partitions=[partition])).inputFiles():
                return df
        return self.read(partitions=[])

    def partition_name(self) -> Column:
        """Return an expression for a row's partition name, e.g. `month_key=202503`."""
        return self._name_of(F.struct(*self.layout.partitions))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names of `rows`. There is one per time period, so the list stays small."""
        values_df = rows.select(
            *[F.expr(sql).alias(name) for name, sql in self.layout.partitions.items()]
        )
        return sorted(
            name
            for (name,) in values_df.distinct().select(self.partition_name()).collect()
        )

    def replace(
        self,
        rows: DataFrame,
        shuffle: bool = True,
        built_from: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite the table with deduplicated `rows`, keeping streaming batches, and return the written row count.

        Rows are written once, and readers see the previous snapshot until the write completes. `shuffle` can be
        disabled for rows read directly from a table with the same or finer partitioning.
        """
        rebuilds = self.head().rebuilds + 1
        inactive_base = f"{BASE}{rebuilds % 2}"
        if shuffle and self.layout.clustered and self.layout.version:
            candidates_df = self._contenders_in_ranges(self._conform(rows))
        else:
            candidates_df = self._arranged(
                self._contenders(self._conform(rows)), shuffle
            )
        has_sequence = (
            self.layout.sequence
            and rows.schema[self.layout.sequence].dataType != NullType()
        )
        resolved_df = (
            self._ranked(candidates_df, self._file_order)
            if has_sequence
            else candidates_df
        )
        row_count, partitions = self._write(resolved_df, inactive_base, "static")
        self.commit(
            partitions,
            rebuilds=rebuilds,
            loads=[inactive_base],
            changed_in={},
            built_from=built_from,
        )
        return row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        shuffle: bool = True,
        built_from: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite only the partitions present in `rows` and return the written row count."""
        row_count, partitions = self._write(
            self._arranged(self._conform(rows), shuffle), self.head().loads[0]
        )
        self.commit(partitions, built_from=built_from)
        return row_count

    def upsert(
        self, rows: DataFrame, built_from: Mapping[str, str] | None = None
    ) -> None:
        """Upsert `rows` by key, rewriting only the affected partitions.

        An incoming row replaces the existing one unless its version is older. Only versioned tables support duplicate
        keys in `rows`.
        """
        if not self.head().changed_in:
            self.replace(rows, built_from=built_from)
        elif partitions := self.partitions_of(rows):
            # Also commit before writing, so derived tables see the change if the job crashes right after the write.
            self.commit(partitions, built_from=None)
            self._merge(rows, partitions)
            self.commit(partitions, built_from=built_from)

    def _merge(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Merge `rows` into the base load.

        Existing rows are shuffled only once, because the sort for the file layout also co-locates each key's rows.
        """
        base_load = self.head().loads[0]
        incoming_df = self._conform(rows).withColumn("_is_new", F.lit(True))
        existing_df = (
            self._scan([base_load], partitions)
            .drop("load_id", SECTION)
            .withColumn("_is_new", F.lit(False))
        )
        if self.layout.clustered:
            merged_df = self._contenders_in_ranges(
                incoming_df.unionByName(existing_df), "_is_new"
            )
        else:
            partitioned_df = self._in_ranges(
                self._contenders(incoming_df).unionByName(existing_df)
            )
            merged_df = self._contenders(partitioned_df, self._file_order, "_is_new")
        self._write(
            self._ranked(merged_df, self._file_order).drop("_is_new"), base_load
        )

    def _arranged(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        if not shuffle:
            return rows
        # Both strategies split large partitions across tasks and coalesce small ones.
        return (
            self._in_ranges(rows)
            if self.layout.clustered
            else rows.hint("rebalance", *self.layout.partitions)
        )

    def _contenders(
        self, rows: DataFrame, key: Sequence[str] = (), *tiebreakers: str
    ) -> DataFrame:
        """Keep the latest row per key or, with a sequence column, the latest sequenced and latest unsequenced row."""
        # The last key column is the most selective, so putting it first speeds up the sort.
        key = list(key or self.layout.key[::-1])
        order_by = [*map(F.expr, self.layout.version), *tiebreakers]
        if self.layout.sequence:
            key = [*key, F.isnull(self.layout.sequence)]
            order_by = [self.layout.sequence, *order_by]
        return latest_per_key(rows, key, order_by) if order_by else rows

    def _contenders_in_ranges(self, rows: DataFrame, *tiebreakers: str) -> DataFrame:
        """Deduplicate like `_contenders`, reusing the shuffle that range-partitions the output files.

        The number of ranges is estimated from a sample. If a skewed key would take up much of a range, its versions
        are first reduced map-side, which costs an extra shuffle. The result is the same either way.
        """
        key_counts_df = (
            rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(*self.layout.key).count()
        )
        total_rows, max_per_key = (
            (n or 0) / _SAMPLE_FRACTION
            for n in key_counts_df.agg(F.sum("count"), F.max("count")).first()
        )
        if max_per_key > ROWS_PER_RANGE / 10:
            return self._in_ranges(self._contenders(rows, (), *tiebreakers))
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, total_rows / _MIN_ROWS_PER_RANGE
        )
        num_ranges = math.ceil(max(total_rows / ROWS_PER_RANGE, parallelism, 1))
        return self._contenders(
            rows.repartitionByRange(num_ranges, *self._file_order),
            self._file_order,
            *tiebreakers,
        )

    def _ranked(self, candidates_df: DataFrame, key: Sequence[str]) -> DataFrame:
        return candidates_df

    @property
    def _file_order(self) -> list[str]:
        return list(dict.fromkeys([*self.layout.partitions, *self.layout.key]))

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self._file_order)

    def _conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        casts = [
            f"CAST({self._derived.get(column.name, column.name)} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.stored_schema
        ]
        return rows.selectExpr(*casts, *extra_cols)

    def _name_of(self, partition: Column) -> Column:
        parts = [
            F.concat(F.lit(f"{name}="), partition[name].cast("string"))
            for name in self.layout.partitions
        ]
        return F.concat_ws("/", *parts)

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/load_id={load_id}"

    def _scan(
        self,
        loads: Collection[str],
        partitions: Collection[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        paths, schema_ddl = (
            list(map(self._folder, loads)),
            f"{self._stored_columns}, {SECTION} string, load_id string",
        )
        if partitions is not None:
            paths = [
                f"{path}/{partition}" for path in paths for partition in partitions
            ]
        if not (existing_paths := [path for path in paths if exists(self.spark, path)]):
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema_ddl}>>)) LIMIT 0"
            )
        df = (
            self.spark.read.schema(schema_ddl)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return df if where is None else df.where(where)

    def _write(
        self, rows: DataFrame, load_id: str, overwrite_mode: str = "dynamic"
    ) -> tuple[int, list[str]]:
        """Write one load and return its row count and partition names."""
        observation = Observation()
        partition_names = F.transform(
            F.collect_set(F.struct(*self.layout.partitions)), self._name_of
        )
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), partition_names.alias("in")
        )
        self._save(
            observed_df,
            self._folder(load_id),
            list(self.layout.partitions),
            overwrite_mode,
        )
        return observation.get["rows"], observation.get["in"]

    def _save(
        self,
        rows: DataFrame,
        path: str,
        partition_cols: list[str],
        overwrite_mode: str = "dynamic",
    ) -> None:
        (
            parquet_writer(
                rows.sortWithinPartitions(
                    *dict.fromkeys([*partition_cols, *self.layout.key])
                )
            )
            .option("partitionOverwriteMode", overwrite_mode)
            .parquet(
                path, mode="overwrite", partitionBy=partition_cols, compression="snappy"
            )
        )


class StreamTable(Table):
    """A table that also accepts streaming writes.

    Streams never commit or rewrite existing rows, so batch jobs can run concurrently with them. Each micro-batch is a
    load named `<stream>-<number>`, which becomes visible once marked complete and is overwritten on replay.

    Loads too small for their own files are combined into one, with a `SECTION` column identifying each. Readers skip
    rows flagged `is_hidden`.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        super().__init__(spark, root, layout)
        self._stored_columns += ", is_hidden boolean"
        self._derived["is_hidden"] = "false"
        self._complete: dict[str, list[str]] = {}

    def append(
        self, rows: DataFrame, load_id: str, suffix: Column | None = None
    ) -> None:
        """Write one micro-batch. With `suffix`, split it into loads `<load_id>.<suffix>` that become visible in order.

        Each suffix adds a directory. A `SECTION` column subdivides a load without that overhead, since sections share
        their files and completion marker.
        """
        load_id_col = (
            F.lit(load_id) if suffix is None else F.concat(F.lit(f"{load_id}."), suffix)
        )
        section_cols = [SECTION] if SECTION in rows.columns else []
        self._save_loads(
            self._conform(
                rows.withColumn("load_id", load_id_col), "load_id", *section_cols
            )
        )
        partitions_by_load: dict[str, list[str]] = {}
        for path in glob_paths(
            self.spark,
            self.path,
            f"load_id={load_id}{'' if suffix is None else '.*'}{self._levels}",
        ):
            load_dir, _, partition = path.partition("/")
            partitions_by_load.setdefault(load_dir, []).append(partition)
        for load_dir, partitions in partitions_by_load.items():
            if not exists(
                self.spark,
                marker_path := f"{self.path}/{load_dir}/{_COMPLETION_MARKER}",
            ):
                write_text(self.spark, marker_path, json.dumps(partitions))

    def has_batch(self, load_id: str) -> bool:
        """Return whether the batch has a completion marker."""
        return exists(self.spark, f"{self._folder(load_id)}/{_COMPLETION_MARKER}")

    def batches(
        self, head: Commit | None = None, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Map each complete, uncompacted batch to its partitions, in batch order.

        If `partitions` is given, include only batches that touch at least one of them.
        """
        head = head or self.head()
        uncompacted = [
            load
            for load in self._batch_folders()
            if load > head.folded.get(_parse_stream_name(load), "")
        ]
        cached = self._complete
        self._complete = {
            load: cached.get(load)
            or json.loads(
                read_text(self.spark, f"{self._folder(load)}/{_COMPLETION_MARKER}")
            )
            for load in uncompacted
            if load in cached or self.has_batch(load)
        }
        return {
            load: names
            for load, names in self._complete.items()
            if partitions is None or not set(names).isdisjoint(partitions)
        }

    def superseded(self) -> list[str]:
        """Return the directories of compacted batches. They are no longer read, so their owner can delete them."""
        last_compacted = self.head().folded
        return [
            self._folder(load)
            for load in self._batch_folders()
            if load <= last_compacted.get(_parse_stream_name(load), "")
        ]

    def revisions(self) -> dict[str, str]:
        batches, tokens = self.batches(), super().revisions()
        for load, partitions in batches.items():
            for partition in partitions:
                tokens[partition] = hashlib.sha256(
                    f"{tokens.get(partition)} {load}".encode()
                ).hexdigest()[:16]
        return tokens

    def read(
        self, where: Column | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest version of each row. Only partitions with streaming batches need deduplication on read."""
        batches = self.batches(head := self.head(), partitions)
        df = self._scan([*head.loads, *batches], partitions, where)
        if batches and self.layout.version:
            is_streamed = self.partition_name().isin(_partitions_in(batches))
            df = df.where(~is_streamed).unionByName(
                self._settled(df.where(is_streamed))
            )
        return self._visible(df)

    def read_versions(self, loads: Collection[str] | None = None) -> DataFrame:
        """Read `loads` (all active loads by default) without deduplicating versions.

        Each row includes its `load_id`, formatted as `<load>.<section>` if the row belongs to a section.
        """
        head = self.head()
        df = self._scan([*head.loads, *self.batches(head)] if loads is None else loads)
        return self._visible(
            df.withColumn("load_id", F.concat_ws(".", "load_id", SECTION)), "load_id"
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest version of the rows that match `keys_df`, using all of its columns as the join key."""
        head = self.head()
        partitions = self.partitions_of(keys_df)
        existing_df = self._scan(
            [*head.loads, *self.batches(head, partitions)], partitions
        )
        return self._visible(
            self._settled(
                existing_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
            )
        )

    def compact(self) -> int:
        """Compact all complete batches into a few sorted files in one write and return the affected partition count.

        Versioned rows are merged into the base load, where duplicates are harmless. Unversioned rows go to a new load,
        which is activated by the same commit that retires their batches.
        """
        batches = self.batches(head := self.head())
        if not batches:
            return 0
        df = self.read_versions(batches)
        partitions = _partitions_in(batches)
        loads = head.loads
        if self.layout.version:
            self._merge(df, partitions)
        else:
            loads = [*loads, f"{BASE}.{head.number}"]
            self._write(self._arranged(self._conform(df)), loads[-1], "static")
        self.retire(batches, changed=partitions, loads=loads)
        return len(partitions)

    def upsert_and_compact(self, rows: DataFrame) -> None:
        """Merge `rows` and all complete batches into a versioned table, rewriting each affected partition once."""
        if batches := self.batches():
            self.upsert(
                self._conform(rows).union(self._conform(self.read_versions(batches)))
            )
            self.retire(batches)
        else:
            self.upsert(rows)

    def retire(self, batches: Collection[str], **updates) -> None:
        """Write a commit that marks `batches`, and all earlier batches of their streams, as superseded."""
        self.commit(
            folded={
                **self.head().folded,
                **{_parse_stream_name(load): load for load in sorted(batches)},
            },
            **updates,
        )

    def retain(self, kept: Column) -> None:
        """Delete rows that fail the `kept` predicate, including those in compacted batches, in one staged job.

        Affected directories are rewritten in place, so no row can be duplicated. Dynamic partition overwrite only
        replaces directories that receive a row, so each gets a hidden placeholder row of nulls.
        """
        partition_cols = ["load_id", *self.layout.partitions]
        loads = [
            name.partition("=")[2]
            for name in glob_paths(self.spark, self.path, "load_id=*")
        ]
        existing_df = self._scan(loads).where(~F.col("is_hidden"))
        affected_df = existing_df.where(~kept).select(*partition_cols).distinct()
        retained_df = existing_df.where(kept).join(
            affected_df, partition_cols, "left_semi"
        )
        self._save_loads(
            retained_df.unionByName(
                affected_df.withColumn("is_hidden", F.lit(True)),
                allowMissingColumns=True,
            )
        )

    def _ranked(self, candidates_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Hide the lower-versioned of each key's two candidate rows.

        The hidden row is kept because a row with a higher sequence number but an older version can make it current.
        """
        if not self.layout.sequence:
            return candidates_df
        version_window = Window.partitionBy(*key).orderBy(
            *[F.expr(sql).desc() for sql in self.layout.version]
        )
        return candidates_df.withColumn(
            "is_hidden", F.row_number().over(version_window) > 1
        )

    def _settled(self, rows: DataFrame) -> DataFrame:
        return self._ranked(self._contenders(rows), self.layout.key[::-1])

    def _visible(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return rows.where(~F.col("is_hidden")).select(*self.schema.names, *extra_cols)

    @property
    def _levels(self) -> str:
        return "/*=*" * len(self.layout.partitions)

    def _batch_folders(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in glob_paths(self.spark, self.path, "load_id=*-*")
        ]

    def _save_loads(self, rows: DataFrame) -> None:
        partition_cols = ["load_id", *self.layout.partitions]
        self._save(rows.hint("rebalance", *partition_cols), self.path, partition_cols)


def _parse_stream_name(load_id: str) -> str:
    return load_id.partition("-")[0]


def _partitions_in(batches: Mapping[str, list[str]]) -> list[str]:
    return sorted(
        {partition for partitions in batches.values() for partition in partitions}
    )

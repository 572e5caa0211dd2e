from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chandlery.session import new_scratch_path
from chandlery.sources import tables
from chandlery.sources.tables import Layout, StreamTable, Table
from tests.support import collect_map, values

LAYOUT = Layout(
    "things",
    "id int, version int, note string, tens int",
    {"tens": "id div 10"},
    ("id",),
    ("version",),
)


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, version int, note string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), LAYOUT)


@pytest.fixture
def stream_table(spark, tmp_path):
    return StreamTable(spark, str(tmp_path), LAYOUT)


def read_notes(table):
    return values(table.read(), "id", "note")


def list_partition_files(table, partition):
    return sorted(Path(table.path).glob(f"*/{partition}/*.parquet"))


def test_empty_table_has_declared_columns(table):
    assert table.is_empty() and table.read().columns == [
        "id",
        "version",
        "note",
        "tens",
    ]
    table.create()
    assert table.is_empty() and read_notes(table) == []


def test_create_validates_schema_of_existing_table(spark, table, tmp_path):
    table.create()
    table.create()
    changed_layout = replace(
        LAYOUT, columns="id bigint, version int, note string, tens int"
    )
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, str(tmp_path), changed_layout).create()


def test_replace_overwrites_entire_table(table, things):
    table.replace(things((1, 1, "old"), (2, 1, "old"), (25, 1, "old")))
    assert table.replace(things((1, 0, "new"), (31, 0, "new"))) == 2
    assert read_notes(table) == [(1, "new"), (31, "new")]
    assert table.replace(things()) == 0
    assert read_notes(table) == []


def test_failed_replace_preserves_existing_data(table, things):
    table.replace(things((1, 1, "old")))
    failing_df = things((1, 2, "new"), (25, 2, "new")).withColumn(
        "note", F.raise_error("out of order").cast("string")
    )
    with pytest.raises(Exception, match="out of order"):
        table.replace(failing_df)
    assert read_notes(table) == [(1, "old")]


def test_replace_partitions_preserves_other_partitions(table, things):
    table.replace_partitions(things((1, 1, "old"), (2, 1, "old"), (25, 1, "old")))
    table.replace_partitions(things((1, 1, "new"), (1, 1, "new")))
    assert read_notes(table) == [(1, "new"), (1, "new"), (25, "old")]


def test_upsert_keeps_latest_version_and_rewrites_only_affected_partitions(
    table, things
):
    table.upsert(
        things(
            (1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (4, 5, "old"), (25, 5, "old")
        )
    )
    files_before = list_partition_files(table, "tens=2")
    table.upsert(
        things(
            (1, 4, "older"),
            (2, 5, "tie"),
            (3, 6, "newer"),
            (3, 7, "newest"),
            (11, 1, "added"),
        )
    )
    assert read_notes(table) == [
        (1, "old"),
        (2, "tie"),
        (3, "newest"),
        (4, "old"),
        (11, "added"),
        (25, "old"),
    ]
    assert list_partition_files(table, "tens=2") == files_before != []


@pytest.mark.parametrize(
    ("key", "winners", "shuffles"), [("id div 2", 90_000, 1), ("least(id, 99)", 100, 2)]
)
def test_clustered_table_shuffles_twice_only_for_skewed_key(
    spark, tmp_path, monkeypatch, key, winners, shuffles
):
    monkeypatch.setattr(tables, "ROWS_PER_RANGE", 50_000)
    table = Table(
        spark,
        str(tmp_path),
        replace(LAYOUT, partitions={"tens": "id div 1000000"}, clustered=True),
    )
    original_save, plans = table._save, []

    def capture_plan_and_save(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_save(df, *args)

    table._save = capture_plan_and_save
    assert (
        table.replace(
            spark.range(180_000).selectExpr(
                f"{key} AS id", "id AS version", "'a' AS note"
            )
        )
        == winners
    )
    assert plans[0].count("Exchange") == shuffles
    assert values(table.read(F.col("id") == winners - 1), "version") == [179_999]


def test_failed_upsert_leaves_last_partition_unchanged(table, things):
    table.upsert(things((1, 1, "old")))
    with pytest.raises(Exception, match="out of order"):
        table.upsert(
            things((25, 1, "new")).withColumn(
                "note", F.raise_error("out of order").cast("string")
            )
        )
    assert values(table.last_partition(), "note") == ["old"]


def test_appending_same_batch_is_idempotent(spark, stream_table, things):
    for _ in range(2):
        stream_table.append(things((1, 1, "a"), (25, 1, "b")), "feed-0")
    assert spark.read.parquet(stream_table.path).count() == 2


def test_reads_are_deduplicated_before_and_after_compaction(
    spark, stream_table, things
):
    stream_table.append(
        things((1, 2, "streamed"), (2, 0, "streamed"), (11, 1, "first")), "feed-0"
    )
    stream_table.upsert(things((1, 1, "batch"), (2, 1, "batch"), (25, 1, "batch")))
    stream_table.append(things((11, 2, "second")), "feed-1")
    expected = [(1, "streamed"), (2, "batch"), (11, "second"), (25, "batch")]
    assert read_notes(stream_table) == expected
    keys_df = spark.createDataFrame([(11,), (11,), (99,)], "id int")
    assert collect_map(stream_table.read_matching(keys_df), "id", "note") == {
        11: "second"
    }

    files_before = list_partition_files(stream_table, "tens=2")
    assert stream_table.compact() == 2
    assert (
        read_notes(stream_table)
        == values(stream_table.read_versions(), "id", "note")
        == expected
    )
    assert list_partition_files(stream_table, "tens=2") == files_before
    assert [Path(batch_dir).name for batch_dir in stream_table.superseded()] == [
        "load_id=feed-0",
        "load_id=feed-1",
    ]
    assert stream_table.compact() == 0


def test_uncommitted_batch_is_not_read_or_compacted(stream_table, things):
    stream_table.append(things((1, 1, "whole")), "feed-0")
    things((11, 1, "half")).write.parquet(f"{stream_table.path}/load_id=feed-1/tens=1")
    assert stream_table.compact() == 1 and read_notes(stream_table) == [(1, "whole")]
    stream_table.append(things((11, 1, "half"), (21, 1, "other half")), "feed-1")
    assert len(read_notes(stream_table)) == 3


def test_replace_preserves_streaming_batches(stream_table, things):
    stream_table.replace(things((1, 1, "old"), (25, 1, "old")))
    stream_table.append(things((11, 1, "streamed")), "feed-0")
    stream_table.replace(things((1, 1, "new")))
    assert read_notes(stream_table) == [(1, "new"), (11, "streamed")]


def test_compaction_job_count_is_independent_of_partition_count(
    spark, tmp_path, things
):
    job_counts = []
    for num_partitions in (2, 20):
        table = StreamTable(spark, str(tmp_path / str(num_partitions)), LAYOUT)
        table.append(
            things(*[(10 * tens, 1, "a") for tens in range(num_partitions)]), "feed-0"
        )
        spark.sparkContext.setJobGroup(table.path, "compaction")
        assert table.compact() == num_partitions
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.path))
        )
    assert job_counts[0] == job_counts[1] > 0


INITIAL_ROWS = [(1, "base"), (2, "streamed"), (11, "streamed"), (25, "base")]
MAINTENANCE_OPERATIONS = {
    "replace": (lambda table: table.replace(table.read("id = 1")), INITIAL_ROWS[:3]),
    "compact": (lambda table: table.compact(), INITIAL_ROWS),
    "retain": (lambda table: table.retain(F.col("id").isin(2, 25)), INITIAL_ROWS[1::2]),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("version", [("version",), ()], ids=["versioned", "appended"])
@pytest.mark.parametrize("dies", ["writing", "after writing"])
@pytest.mark.parametrize("job", MAINTENANCE_OPERATIONS)
def test_maintenance_is_atomic_and_writes_once(spark, things, job, dies, version):
    table = StreamTable(
        spark, new_scratch_path(spark, "upkeep"), replace(LAYOUT, version=version)
    )
    table.replace(things((1, 1, "base"), (25, 1, "base")))
    table.append(things((2, 1, "streamed"), (11, 1, "streamed")), "feed-0")
    (operation, expected), original_save, writes = (
        MAINTENANCE_OPERATIONS[job],
        table._save,
        [],
    )

    def failing_save(df, *args):
        original_save(
            (
                df.withColumn("note", F.raise_error("power cut").cast("string"))
                if dies == "writing"
                else df
            ),
            *args,
        )
        raise OSError("power cut")

    table._save = failing_save
    with pytest.raises(Exception, match="power cut"):
        operation(table)
    assert read_notes(table) in (INITIAL_ROWS, expected)
    table._save = lambda *args: writes.append(original_save(*args))
    operation(table)
    assert read_notes(table) == expected and len(writes) == 1


def test_retention_purges_expired_rows_from_compacted_batches(spark, tmp_path, things):
    table = StreamTable(spark, str(tmp_path), replace(LAYOUT, version=()))
    table.append(things((1, 1, "expired"), (11, 1, "kept")), "feed-0")
    table.compact()
    table.retain(F.col("id") > 1)
    assert read_notes(table) == [(11, "kept")] and "expired" not in values(
        spark.read.parquet(table.path), "note"
    )


def test_all_tables_in_new_lake_are_queryable(spark, lake):
    lake.create_tables()
    lake.create_views()
    assert all(spark.table(name).isEmpty() for name in lake.tables)

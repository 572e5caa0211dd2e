"""Populate the serving tables used by dashboards and register them in the catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.models.volume import volume_profile
from chandlery.plans.coins import load_coins
from chandlery.plans.gold import build_gold, dim_exchange
from chandlery.plans.regimes import update_regimes
from chandlery.plans.silver import upsert_new_bronze_files
from chandlery.plans.upkeep import expire_signals, get_last_published_at
from chandlery.sources.catalog import register_datasets
from chandlery.sources.history import SilverHistory
from chandlery.sources.intake import IncrementalFiles
from chandlery.sources.lake import Lake
from chandlery.sources.landing import read_landed
from chandlery.sources.tables import Table
from chandlery.steps import run_concurrently
from chandlery.streaming.consumer import consume_landed


def refresh_serving_tables(lake: Lake, data_dir: str) -> None:
    """Refresh the archive, silver, gold and live tables from the landed logs."""
    spark = lake.spark

    def refresh_batch_tables() -> None:
        run_concurrently(
            spark,
            lambda: upsert_new_bronze_files(lake, data_dir),
            lambda: load_coins(lake, data_dir),
        )
        history = SilverHistory(lake)
        steps = [partial(build_gold, lake)]
        if history.stale_dates("mart_market_regime") != []:
            steps.append(partial(update_regimes, lake, history))
        if history.stale_dates("mart_volume_profile") != []:
            hourly_volume = volume_profile(history.minutes("volume"))
            steps.append(
                partial(
                    lake.mart_volume_profile.replace,
                    hourly_volume,
                    built_from=history.revisions,
                )
            )
        run_concurrently(spark, *steps)

    def refresh_live_tables() -> None:
        consume_landed(lake, data_dir, ["live", "signals"])
        expire_signals(lake, get_last_published_at(spark, data_dir))

    run_concurrently(
        spark,
        refresh_batch_tables,
        refresh_live_tables,
        lambda: _archive_new_files(lake, lake.kline_archive, data_dir, "bronze_klines"),
        lambda: _archive_new_files(lake, lake.trade_archive, data_dir, "bronze_trades"),
        lambda: dim_exchange(spark, data_dir, lake.root),
    )


def serving_catalog(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Refresh the lake, register its datasets in the catalog, and summarize each from a separate Spark session."""
    lake = Lake(spark, lake_dir)
    refresh_serving_tables(lake, data_dir)
    dataset_kinds = register_datasets(lake, database)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)

    def summarize_dataset(name: str) -> DataFrame:
        df = reader_session.table(name)
        symbol_count = (
            F.count_distinct("symbol")
            if "symbol" in df.columns
            else F.lit(None).cast("bigint")
        )
        labels = F.lit(name).alias("dataset"), F.lit(dataset_kinds[name]).alias(
            "dataset_kind"
        )
        return df.agg(
            *labels, F.count("*").alias("row_count"), symbol_count.alias("symbol_count")
        )

    return reduce(DataFrame.union, map(summarize_dataset, dataset_kinds))


def _archive_new_files(lake: Lake, archive: Table, data_dir: str, dataset: str) -> None:
    """Overwrite the archive's date partitions affected by new files, using all landed rows for those dates."""
    if new_files := IncrementalFiles(lake, data_dir, dataset, edition="archive"):
        dates = [
            partition.partition("=")[2]
            for partition in archive.partitions_of(new_files.read())
        ]
        partition_date = F.expr(archive.layout.partitions["partition_date"]).cast(
            "string"
        )
        archive.replace_partitions(
            read_landed(lake.spark, data_dir, dataset).where(partition_date.isin(dates))
        )
        new_files.record("archive")

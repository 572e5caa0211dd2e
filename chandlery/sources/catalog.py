"""Register the lake's datasets under stable names in the Spark catalog, for dashboards in other sessions.

Each dataset is a view over its data directories and commit manifests, both resolved at query time. It therefore
reflects later loads, batches, compactions and rebuilds without being registered again. With a metastore the views are
persistent; otherwise they are available to all sessions for the lifetime of the application.
"""

from chandlery.sources.files import exists
from chandlery.sources.lake import Lake
from chandlery.sources.tables import StreamTable, Table

TABLE, VIEW = "table", "view"

_BRONZE_CANDLE_COLUMNS = """ingested_at, exchange, symbol, timeframe, open_time, open_price, high_price, low_price, close_price,
    volume, close_time, quote_asset_volume, trade_count, source_file, partition_date"""
_SNAPSHOT_COLUMNS = "snapshot_id, provider, snapshot_date, ingested_at, payload"
_VIEWS = {
    "stg_klines": "SELECT * EXCEPT (origin, record_id) FROM {database}.silver_klines",
    "v_daily_klines": """
        SELECT exchange, symbol, partition_date AS trade_date, min_by(open_price, open_ms) AS day_open,
               max(high_price) AS day_high, min(low_price) AS day_low, max_by(close_price, open_ms) AS day_close,
               sum(volume) AS day_volume, sum(quote_volume) AS day_quote_volume, sum(trade_count) AS day_trade_count
        FROM {database}.silver_klines WHERE timeframe = '1m' GROUP BY exchange, symbol, partition_date""",
}


def register_datasets(lake: Lake, database: str = "default") -> dict[str, str]:
    """Create or replace all datasets in `database` and return a mapping of name to type. Stored rows are unchanged."""
    serving_tables = ("silver_klines", "fact_candles", "dim_coin", "dim_exchange")
    marts = ("mart_volatility", "mart_market_regime", "mart_volume_profile")
    tables = {
        "bronze_klines": _union_sql(
            _BRONZE_CANDLE_COLUMNS, lake.kline_archive, lake.bronze_klines
        ),
        "bronze_trades": _rows_sql(lake.trade_archive),
        "bronze_coin_metadata": _union_sql(
            _SNAPSHOT_COLUMNS, lake.bronze_coins, lake.invalid_snapshots
        ),
        "silver_coin_metadata": _rows_sql(lake.silver_coins),
        **{name: _rows_sql(lake.tables[name]) for name in (*serving_tables, *marts)},
        "rt_latest_kline": _rows_sql(lake.live_klines),
        "rt_signals": _rows_sql(lake.signals),
    }
    views = {
        name: statement.format(database=_quote_identifier(database))
        for name, statement in _VIEWS.items()
    }
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, statement in (tables | views).items():
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {statement}"
        )
    return dict.fromkeys(tables, TABLE) | dict.fromkeys(views, VIEW)


def _union_sql(columns: str, *tables: Table) -> str:
    return " UNION ALL ".join(
        f"SELECT {columns} FROM ({_rows_sql(table)})" for table in tables
    )


def _rows_sql(table: Table) -> str:
    """Build SQL equivalent to calling `table.read()` at query time."""
    _ensure_schema_file(table)
    columns = ", ".join(
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in table.schema
    )
    source = f"parquet.{_quote_identifier(table.path)}"
    is_committed = f"array_contains({_latest_commit_field_sql(table, 'loads', 'array<string>')}, load_id)"
    if not isinstance(table, StreamTable):
        return f"SELECT {columns} FROM {source} WHERE {is_committed}"

    last_compacted_id = f"try_element_at({_latest_commit_field_sql(table, 'folded', 'map<string, string>')}, substring_index(load_id, '-', 1))"
    is_uncompacted = (
        f"contains(load_id, '-') AND load_id > coalesce({last_compacted_id}, '')"
    )
    query = f"SELECT * FROM {source} WHERE ({is_committed} OR {is_uncompacted})"
    if table.layout.version:
        # Filter by the short list of partitions. A join on them would shuffle each partition's rows to a single task.
        partition = f"struct({', '.join(table.layout.partitions)})"
        needs_dedup = f"array_contains((SELECT collect_set({partition}) FROM {source} WHERE {is_uncompacted}), {partition})"
        dedup_query = _deduplicate_sql(table, f"{query} AND {needs_dedup}")
        return f"""SELECT {columns} FROM ({query} AND NOT {needs_dedup}) WHERE NOT is_hidden
            UNION ALL SELECT {columns} FROM ({dedup_query})"""
    return f"SELECT {columns} FROM ({query}) WHERE NOT is_hidden"


def _deduplicate_sql(table: Table, query: str) -> str:
    def select_latest(subquery: str, key: list[str], order_by: list[str]) -> str:
        window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(f'{expr} DESC' for expr in order_by)}"
        ranked_query = (
            f"SELECT *, row_number() OVER ({window}) AS place FROM ({subquery})"
        )
        return f"SELECT * EXCEPT (place) FROM ({ranked_query}) WHERE place = 1"

    layout = table.layout
    key = [*layout.key, *layout.partitions]
    if layout.sequence:
        query = select_latest(
            query,
            [*key, f"{layout.sequence} IS NULL"],
            [layout.sequence, *layout.version],
        )
    return select_latest(query, key, list(layout.version))


def _latest_commit_field_sql(table: Table, field: str, data_type: str) -> str:
    latest_commit = "max_by(value, CAST(get_json_object(value, '$.number') AS bigint))"
    return f"(SELECT from_json({latest_commit}, '{field} {data_type}').{field} FROM text.{_quote_identifier(table.commits_path)})"


def _ensure_schema_file(table: Table) -> None:
    """Ensure the table has a permanent empty Parquet file, as querying by path needs a file for schema inference."""
    table.create()
    null_partition = "/".join(
        f"{name}=__HIVE_DEFAULT_PARTITION__" for name in table.layout.partitions
    )
    if not exists(
        table.spark, schema_dir := f"{table.path}/load_id=columns/{null_partition}"
    ):
        empty_df = table.spark.createDataFrame([], table.stored_schema).limit(0)
        empty_df.drop(*table.layout.partitions).write.parquet(schema_dir)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

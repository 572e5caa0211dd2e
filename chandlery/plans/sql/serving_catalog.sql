-- uses: fact_candles, dim_coin, dim_exchange, mart_volatility, mart_market_regime, mart_volume_profile
-- uses: silver_rebuild, coin_metadata_refresh, stream_latest_kline, signal_retention apart, daily_klines
SELECT 'bronze_klines' AS dataset, 'table' AS dataset_kind,
       count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM bronze_klines
UNION ALL SELECT 'bronze_trades', 'table', count(*), count(DISTINCT symbol) FROM bronze_trades
UNION ALL SELECT 'bronze_coin_metadata', 'table', count(*), NULL FROM coin_snapshots
UNION ALL SELECT 'silver_klines', 'table', count(*), count(DISTINCT symbol) FROM silver_rebuild
UNION ALL SELECT 'silver_coin_metadata', 'table', count(*), count(DISTINCT symbol) FROM coin_metadata_refresh
UNION ALL SELECT 'fact_candles', 'table', count(*), count(DISTINCT symbol) FROM fact_candles
UNION ALL SELECT 'dim_coin', 'table', count(*), count(DISTINCT symbol) FROM dim_coin
UNION ALL SELECT 'dim_exchange', 'table', count(*), NULL FROM dim_exchange
UNION ALL SELECT 'mart_volatility', 'table', count(*), count(DISTINCT symbol) FROM mart_volatility
UNION ALL SELECT 'mart_market_regime', 'table', count(*), count(DISTINCT symbol) FROM mart_market_regime
UNION ALL SELECT 'mart_volume_profile', 'table', count(*), count(DISTINCT symbol) FROM mart_volume_profile
UNION ALL SELECT 'rt_latest_kline', 'table', count(*), count(DISTINCT symbol) FROM stream_latest_kline
UNION ALL SELECT 'rt_signals', 'table', coalesce(sum(kept_count), 0)::BIGINT, count(DISTINCT symbol)
FROM signal_retention WHERE kept_count > 0
UNION ALL SELECT 'stg_klines', 'view', count(*), count(DISTINCT symbol) FROM silver_rebuild
UNION ALL SELECT 'v_daily_klines', 'view', count(*), count(DISTINCT symbol) FROM daily_klines

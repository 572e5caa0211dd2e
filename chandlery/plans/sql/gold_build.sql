-- uses: newest_candles, fact_candles, mart_volatility, dim_coin
WITH model_rows(model, moment, has_failed, control) AS (
    SELECT 'stg_klines', open_time,
           timeframe NOT IN ('1m', '3m', '5m', '15m', '30m', '1h', '2h', '4h', '6h', '12h', '1d'), volume
    FROM newest_candles
    UNION ALL SELECT 'fact_candles', open_time, price_change_pct IS NULL, candle_range FROM fact_candles
    UNION ALL SELECT 'mart_volatility', window_start, false, realized_vol_7d FROM mart_volatility
    UNION ALL SELECT 'dim_coin', updated_at, false, market_cap_rank FROM dim_coin
)
SELECT model, strftime(moment, '%Y%m') AS month_key, count(*) AS row_count,
       count(*) FILTER (has_failed) AS failed_rows, sum(coalesce(control, 0)) AS control_total
FROM model_rows GROUP BY ALL

-- uses: newest_candles, page_entries
WITH fetched AS (
    SELECT *, 0::DOUBLE AS quote_volume, run_at AS ingested_at, true AS is_fetched
    FROM page_entries
    WHERE timeframe = '1m' AND open_time >= run_at - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, open_time ORDER BY run_at DESC, page_id, place) = 1
)
SELECT exchange, symbol, timeframe, open_time, open_price, high_price, low_price, close_price, volume, quote_volume,
       ingested_at,
       CASE WHEN NOT is_fetched THEN 'kept' WHEN count(*) OVER candle = 1 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (FROM fetched UNION ALL BY NAME SELECT *, false AS is_fetched FROM newest_candles)
WINDOW candle AS (PARTITION BY exchange, symbol, timeframe, open_time)
QUALIFY row_number() OVER (candle ORDER BY ingested_at DESC, is_fetched DESC) = 1

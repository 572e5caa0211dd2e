-- uses: historical_backfill, stream_kline_consume
WITH versions AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume] AS figures
    FROM (SELECT *, 'backfill' AS origin FROM historical_backfill
          UNION ALL BY NAME SELECT *, 'stream' AS origin FROM stream_kline_consume)
)
SELECT exchange, symbol, timeframe, open_time, open_price, high_price, low_price, close_price, volume, quote_volume,
       ingested_at, origin, figures = lead(figures) OVER candle AS sources_agree
FROM versions
WINDOW candle AS (PARTITION BY exchange, symbol, timeframe, open_time ORDER BY ingested_at DESC, origin = 'backfill')
QUALIFY row_number() OVER candle = 1

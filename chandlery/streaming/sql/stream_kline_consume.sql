-- uses: valid_records
SELECT * EXCLUDE (record_id, published_at, is_closed), published_at AS ingested_at, count(*) OVER candle AS bronze_rows
FROM valid_records WHERE is_closed
WINDOW candle AS (PARTITION BY exchange, symbol, timeframe, open_time)
QUALIFY record_id = max(record_id) OVER candle

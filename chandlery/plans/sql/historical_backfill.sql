-- uses: page_entries
SELECT exchange, symbol, timeframe, open_time,
       open_time - INTERVAL 1 MILLISECOND + to_minutes(
           CASE WHEN timeframe IN ('3m', '5m', '15m', '30m') THEN rtrim(timeframe, 'm')::INTEGER
                WHEN timeframe IN ('1h', '2h', '4h', '6h', '8h', '12h') THEN 60 * rtrim(timeframe, 'h')::INTEGER
                WHEN timeframe = '1d' THEN 1440 ELSE 1 END) AS close_time,
       open_price, high_price, low_price, close_price, volume, 0::DOUBLE AS quote_volume, 0 AS trade_count,
       run_at AS ingested_at
FROM page_entries
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, timeframe, open_time ORDER BY run_at DESC, page_id, place) = 1

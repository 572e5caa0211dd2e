-- uses: stream_signals
SELECT exchange, symbol, open_time, signal_type,
       (row_number() OVER (ORDER BY detected_at DESC, exchange, symbol, open_time, signal_type))::INTEGER AS place,
       detected_at, signal_value, description
FROM stream_signals
WHERE detected_at >= (SELECT max(published_at) FROM kline_records) - INTERVAL 7 DAY
QUALIFY place <= 100

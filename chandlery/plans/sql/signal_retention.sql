-- uses: stream_signals
SELECT exchange, symbol, signal_type, count(*) FILTER (NOT is_kept) AS expired_count,
       count(*) FILTER (is_kept) AS kept_count,
       min(detected_at) FILTER (is_kept) AS oldest_kept, max(detected_at) FILTER (is_kept) AS newest_kept
FROM (
    SELECT *, detected_at >= (SELECT max(published_at) FROM kline_records) - INTERVAL 7 DAY AS is_kept
    FROM stream_signals
)
GROUP BY ALL

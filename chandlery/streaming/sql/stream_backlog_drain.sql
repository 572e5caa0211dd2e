-- The flushes of a backlog that comes as one batch.
-- uses: valid_records, stream_signals
WITH first_closes AS (
    SELECT exchange, symbol, open_time, min(record_id) AS record_id
    FROM valid_records WHERE is_closed AND timeframe = '1m' GROUP BY ALL
),
fired AS (
    SELECT record_id, count(*) AS signals FROM stream_signals JOIN first_closes USING (exchange, symbol, open_time)
    GROUP BY ALL
),
numbered AS (
    SELECT *, (sum(is_closed::INTEGER) OVER (ORDER BY record_id) - is_closed::INTEGER)::BIGINT // 50 AS flush_no
    FROM valid_records LEFT JOIN fired USING (record_id)
)
SELECT 0::BIGINT AS batch_no, flush_no, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       max(published_at) AS last_published_at, count(*) AS updates, count(*) FILTER (is_closed) AS closed_candles,
       coalesce(sum(signals), 0)::BIGINT AS signals, true AS is_stored
FROM numbered GROUP BY flush_no

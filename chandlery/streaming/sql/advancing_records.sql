-- The closed minute records that are later than all before them in their market.
-- uses: valid_records
SELECT * FROM valid_records
WHERE is_closed AND timeframe = '1m'
QUALIFY coalesce(open_time > max(open_time) OVER (
    PARTITION BY exchange, symbol ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)

-- The signals of minute_candles, with their candles and unrounded scores.
-- uses: minute_candles
WITH judged AS (
    SELECT *, count(*) OVER history AS history_length, avg(volume) OVER history AS mean_volume,
           CASE WHEN min(volume) OVER history < max(volume) OVER history THEN stddev_pop(volume) OVER history END
               AS volume_spread,
           avg(high_price - low_price) OVER history AS mean_range
    FROM minute_candles
    WINDOW history AS (PARTITION BY exchange, symbol ORDER BY open_time ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT *, 'volume_spike' AS signal_type, (volume - mean_volume) / volume_spread AS score, 2.5::DOUBLE AS threshold
FROM judged WHERE history_length >= 10 AND volume_spread > 0 AND score > threshold
UNION ALL
SELECT *, 'large_candle', (high_price - low_price) / mean_range AS score, 3 AS threshold
FROM judged WHERE history_length >= 5 AND mean_range > 0 AND score > threshold

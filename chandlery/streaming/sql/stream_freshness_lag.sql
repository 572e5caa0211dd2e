-- uses: valid_records
SELECT exchange, symbol, published_at AS silent_from,
       lead(published_at) OVER (PARTITION BY exchange, symbol ORDER BY published_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(published_at) OVER ())) - epoch_us(published_at)) / 1e6 AS lag_seconds
FROM (SELECT DISTINCT exchange, symbol, published_at FROM valid_records)
QUALIFY lag_seconds > 300

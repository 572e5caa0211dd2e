SELECT exchange, symbol, timeframe, epoch_ms(b.open_time) AS open_time, count(*) AS row_count,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS variant_count,
       variant_count > 1 AS is_conflict, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_klines AS b GROUP BY exchange, symbol, timeframe, b.open_time HAVING count(*) > 1

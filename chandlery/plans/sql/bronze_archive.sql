SELECT exchange, symbol, timeframe, partition_date,
       concat_ws('/', 'klines', exchange, replace(symbol, '/', '-'), timeframe, 'date=' || partition_date)
           AS archive_key,
       count(*) AS row_count, count(DISTINCT open_time) AS candle_count, count(source_file) AS backfilled_rows,
       min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM (SELECT *, epoch_ms(open_time)::DATE AS partition_date FROM bronze_klines)
GROUP BY ALL

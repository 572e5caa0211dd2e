-- uses: stream_kline_consume
SELECT open_time::DATE AS partition_date, sum(bronze_rows)::BIGINT AS rows_before, count(*) AS rows_after
FROM stream_kline_consume GROUP BY ALL

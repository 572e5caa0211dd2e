-- uses: minute_candles
WITH spans AS (
    SELECT exchange, symbol, span, sum(volume) AS vol, sum(quote_volume) AS qvol,
           (arg_max(close_price, open_time) - arg_min(open_price, open_time))
               / nullif(arg_min(open_price, open_time), 0) * 100 AS move
    FROM minute_candles JOIN (VALUES (1), (4), (24)) AS hours(span) ON age_days <= span / 24
    GROUP BY ALL
)
SELECT exchange, symbol,
       coalesce(max(vol) FILTER (span = 1), 0) AS vol_1h, coalesce(max(qvol) FILTER (span = 1), 0) AS qvol_1h,
       max(move) FILTER (span = 1) AS move_pct_1h,
       coalesce(max(vol) FILTER (span = 4), 0) AS vol_4h, max(move) FILTER (span = 4) AS move_pct_4h,
       max(vol) FILTER (span = 24) AS vol_24h, max(qvol) FILTER (span = 24) AS qvol_24h,
       max(move) FILTER (span = 24) AS move_pct_24h
FROM spans GROUP BY ALL

-- Each market's change from its first to its last daily close of the last 30 days.
-- uses: rebased_performance
SELECT exchange, symbol,
       (arg_max(day_close, trade_date) - arg_min(day_close, trade_date))
           / nullif(arg_min(day_close, trade_date), 0) * 100 AS trend
FROM rebased_performance GROUP BY ALL

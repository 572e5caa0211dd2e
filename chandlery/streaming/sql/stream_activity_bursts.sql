-- uses: punctual_trades
SELECT *, (sum(trade_count) OVER (market RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
              ::BIGINT AS prior_count,
       60 * trade_count / prior_count AS rate_ratio
FROM (SELECT exchange, symbol, minute_start, count(*) AS trade_count FROM punctual_trades GROUP BY ALL)
WINDOW market AS (PARTITION BY exchange, symbol ORDER BY minute_start)
QUALIFY trade_count >= 5 AND prior_count >= 10 AND 20 * trade_count > prior_count
    AND minute_start >= min(minute_start) OVER market + INTERVAL 60 MINUTE

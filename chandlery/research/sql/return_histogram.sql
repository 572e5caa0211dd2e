-- uses: minute_candles
WITH changes AS (
    SELECT exchange, symbol, round((close_price - open_price) / nullif(open_price, 0) * 100, 4) AS change
    FROM minute_candles WHERE age_days <= 30 AND abs(change) < 5
),
placed AS (
    SELECT *, min(change) OVER market AS min_pct, max(change) OVER market AS max_pct,
           ((change - min_pct) * 10000)::BIGINT AS above, ((max_pct - min_pct) * 10000)::BIGINT AS width
    FROM changes
    WINDOW market AS (PARTITION BY exchange, symbol)
)
SELECT exchange, symbol, (CASE WHEN width = 0 THEN 0 ELSE least(100 * above // width, 99) END)::INTEGER AS bin_no,
       min_pct, max_pct, count(*) AS candle_count
FROM placed GROUP BY ALL

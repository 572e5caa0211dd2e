-- uses: rebased_performance
WITH closes AS (
    SELECT *, dense_rank() OVER (PARTITION BY exchange ORDER BY trade_date) AS day_no,
           count(DISTINCT symbol) OVER (PARTITION BY exchange) AS symbol_count
    FROM rebased_performance
),
returns AS (
    SELECT exchange, symbol, today.day_no, ln(today.day_close / before.day_close) AS value
    FROM closes AS today JOIN closes AS before USING (exchange, symbol)
    WHERE before.day_no = today.day_no - 1 AND today.day_close > 0 AND before.day_close > 0
    QUALIFY count(*) OVER (PARTITION BY exchange, today.day_no) = today.symbol_count
),
cells AS (
    SELECT exchange, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS day_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
               AS correlation
    FROM returns AS a JOIN returns AS b USING (exchange, day_no) GROUP BY ALL
),
symbols AS (SELECT DISTINCT exchange, symbol FROM closes)
SELECT exchange, symbol_a, symbol_b, coalesce(day_count, 0) AS day_count, correlation
FROM symbols AS a(exchange, symbol_a) JOIN symbols AS b(exchange, symbol_b) USING (exchange)
LEFT JOIN cells USING (exchange, symbol_a, symbol_b)

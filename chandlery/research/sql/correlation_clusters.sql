-- uses: rebased_performance
WITH RECURSIVE returns AS (
    SELECT exchange, symbol, today.trade_date, ln(today.day_close / before.day_close) AS value
    FROM rebased_performance AS today JOIN rebased_performance AS before USING (exchange, symbol)
    WHERE before.trade_date = today.trade_date - 1 AND today.day_close > 0 AND before.day_close > 0
),
links AS (
    SELECT exchange, a.symbol, b.symbol AS other
    FROM returns AS a JOIN returns AS b USING (exchange, trade_date)
    WHERE a.symbol <> b.symbol GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       AND corr(a.value, b.value) >= 0.8
),
reached AS (
    SELECT exchange, symbol, symbol AS member FROM rebased_performance
    UNION
    SELECT r.exchange, r.symbol, l.other
    FROM reached AS r JOIN links AS l ON l.exchange = r.exchange AND l.symbol = r.member
)
SELECT exchange, symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links AS l WHERE l.exchange = r.exchange AND l.symbol = r.symbol) AS link_count
FROM reached AS r GROUP BY exchange, symbol

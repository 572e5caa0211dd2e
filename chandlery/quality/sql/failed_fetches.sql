-- uses: symbol_resolution
SELECT exchange, raw_symbol, timeframe, run_at, symbol, count(*) AS page_count, count(error_text) AS failed_pages,
       first(error_text ORDER BY page_id) FILTER (error_text IS NOT NULL) AS error_text
FROM ohlcv_pages JOIN symbol_resolution USING (exchange, raw_symbol)
GROUP BY ALL HAVING failed_pages > 0

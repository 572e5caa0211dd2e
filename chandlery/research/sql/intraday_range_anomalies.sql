-- uses: wide_ranges
SELECT * FROM wide_ranges ORDER BY range_zscore DESC, exchange, symbol, open_time LIMIT 50

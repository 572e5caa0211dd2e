-- uses: long_wicks
SELECT * FROM long_wicks
ORDER BY greatest(upper_wick_ratio, lower_wick_ratio) DESC, exchange, symbol, open_time LIMIT 50

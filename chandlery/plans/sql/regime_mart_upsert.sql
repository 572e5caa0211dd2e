-- uses: labelled_days
SELECT * EXCLUDE (day_open, day_high, day_low, day_volume)
FROM labelled_days
QUALIFY computed_at = max(computed_at) OVER (PARTITION BY exchange, symbol, trade_date)

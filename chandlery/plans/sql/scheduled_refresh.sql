-- uses: updated_minutes as minute_candles, market_standing
SELECT * EXCLUDE (day_count) FROM market_standing

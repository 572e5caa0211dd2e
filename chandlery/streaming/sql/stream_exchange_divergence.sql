-- uses: last_closed_records as minute_candles, minute_spreads
SELECT * EXCLUDE (spread) FROM minute_spreads WHERE spread_pct > 0.5

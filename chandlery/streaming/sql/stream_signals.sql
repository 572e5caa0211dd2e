-- uses: advancing_records as minute_candles, candle_signals
SELECT exchange, symbol, open_time, signal_type, round(score, 3) AS signal_value, threshold,
       CASE signal_type WHEN 'volume_spike' THEN printf('Volume z-score=%.2f vol=%.0f', score, volume)
            ELSE printf('Range=%.4f ATR=%.4f ratio=%.2fx', high_price - low_price, mean_range, score)
       END AS description,
       published_at AS detected_at
FROM candle_signals

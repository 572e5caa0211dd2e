-- uses: candle_signals
SELECT exchange, symbol, open_time, signal_type, round(score, 3) AS signal_value, threshold FROM candle_signals

-- The usable entries of all complete fetches, with resolved symbols.
-- uses: symbol_resolution
WITH entries AS (
    SELECT exchange, raw_symbol, timeframe, run_at, page_id,
           unnest(candles) AS entry, generate_subscripts(candles, 1) AS place
    FROM ohlcv_pages AS p
    WHERE NOT EXISTS (
        SELECT 1 FROM ohlcv_pages AS f
        WHERE f.error_text IS NOT NULL AND f.exchange = p.exchange AND f.raw_symbol = p.raw_symbol
          AND f.timeframe = p.timeframe AND f.run_at = p.run_at
    )
)
SELECT exchange, symbol, timeframe, run_at, page_id, place, epoch_ms(entry.open_time) AS open_time,
       entry.open_price, entry.high_price, entry.low_price, entry.close_price, entry.volume
FROM entries JOIN symbol_resolution USING (exchange, raw_symbol)
WHERE epoch_ms(entry.open_time) < run_at
  AND entry.open_price + entry.high_price + entry.low_price + entry.close_price + entry.volume IS NOT NULL

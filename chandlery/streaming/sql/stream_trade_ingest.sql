-- uses: sound_trades
SELECT exchange, symbol, trade_id, trade_time, trade_time::DATE AS trade_date, price, quantity, is_buyer_maker,
       ingested_at
FROM sound_trades

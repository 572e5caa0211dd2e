-- uses: valid_records
SELECT exchange, symbol, open_time, close_price, high_price, low_price, volume, published_at AS updated_at
FROM valid_records WHERE timeframe = '1m'
QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY open_time DESC, record_id DESC) = 1
ORDER BY updated_at DESC, exchange, symbol LIMIT 20

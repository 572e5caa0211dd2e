-- The newest version of every candle in bronze.
SELECT exchange, symbol, timeframe, epoch_ms(open_time) AS open_time, epoch_ms(close_time) AS close_time,
       open_price, high_price, low_price, close_price, volume, quote_asset_volume AS quote_volume, trade_count,
       ingested_at
FROM bronze_klines AS b
QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, timeframe, b.open_time
    ORDER BY ingested_at DESC, open_price DESC, high_price DESC, low_price DESC, close_price DESC, volume DESC,
             b.close_time DESC, quote_asset_volume DESC, trade_count DESC
) = 1

-- Now is the open time of the newest candle.
SELECT max(open_time) AS now_ms, epoch_ms(max(open_time)) AS now_time FROM bronze_klines

-- uses: newest_candles
SELECT *, open_time::DATE AS partition_date FROM newest_candles

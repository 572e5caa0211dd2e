-- The valid candle updates among the topic's records and among the dead letters of failed writes.
WITH payloads AS (
    SELECT 'record' AS source, record_id AS id, published_at, payload FROM kline_records
    UNION ALL
    SELECT 'letter', letter_id, NULL, try(decode(from_base64(raw_b64)))
    FROM dead_letters WHERE reason = 'flush_failed_exhausted'
),
parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM payloads)
SELECT source, id, published_at, doc ->> '$.exchange' AS exchange, doc ->> '$.symbol' AS symbol,
       doc ->> '$.interval' AS timeframe,
       epoch_ms(try_cast(doc ->> '$.open_time' AS BIGINT)) AS open_time,
       epoch_ms(try_cast(doc ->> '$.close_time' AS BIGINT)) AS close_time,
       try_cast(doc ->> '$.open' AS DOUBLE) AS open_price, try_cast(doc ->> '$.high' AS DOUBLE) AS high_price,
       try_cast(doc ->> '$.low' AS DOUBLE) AS low_price, try_cast(doc ->> '$.close' AS DOUBLE) AS close_price,
       try_cast(doc ->> '$.volume' AS DOUBLE) AS volume, try_cast(doc ->> '$.quote_volume' AS DOUBLE) AS quote_volume,
       try_cast(doc ->> '$.trade_count' AS INTEGER) AS trade_count,
       try_cast(doc ->> '$.is_closed' AS BOOLEAN) AS is_closed
FROM parsed
WHERE json_type(doc, ['$.exchange', '$.symbol', '$.interval', '$.is_closed'])
      = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'BOOLEAN']
  AND len([kind FOR kind IN json_type(doc, ['$.open_time', '$.close_time', '$.ts', '$.trade_count'])
           IF kind IN ('BIGINT', 'UBIGINT')]) = 4
  AND len([kind FOR kind IN json_type(doc, ['$.open', '$.high', '$.low', '$.close', '$.volume', '$.quote_volume'])
           IF kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) = 6
  AND trade_count IS NOT NULL

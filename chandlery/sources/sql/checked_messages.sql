-- Candle updates and undecodable bodies among the socket messages. The reason is null for a valid update.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ws_messages),
fields AS (
    SELECT *, doc ->> ['$.data.k.t', '$.data.k.T', '$.data.E', '$.data.k.n'] AS integers,
           [try_cast(number AS DOUBLE) FOR number IN
            doc ->> ['$.data.k.o', '$.data.k.h', '$.data.k.l', '$.data.k.c', '$.data.k.v', '$.data.k.q']] AS numbers
    FROM parsed
    WHERE doc IS NULL OR (doc ->> '$.data.e') = 'kline'
)
SELECT *,
       CASE WHEN doc IS NULL THEN 'json_decode_error'
            WHEN json_type(doc, ['$.data.k.s', '$.data.k.i', '$.data.k.x']) = ['VARCHAR', 'VARCHAR', 'BOOLEAN']
                 AND len([i FOR i IN integers IF regexp_full_match(i, '-?[0-9]+')]) = 4
                 AND len([n FOR n IN numbers IF isfinite(n)]) = 6 THEN NULL
            ELSE 'schema_validation_error' END AS reason
FROM fields

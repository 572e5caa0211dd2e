-- The valid coin listings.
WITH parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM coin_snapshots)
SELECT snapshot_id, provider, snapshot_date, ingested_at, doc ->> '$.id' AS coin_id,
       upper(replace(doc ->> '$.symbol', 'ß', 'ss')) AS symbol, doc ->> '$.name' AS coin_name,
       CASE WHEN json_type(doc, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.market_cap_rank' AS INTEGER) END AS market_cap_rank,
       NULL::VARCHAR AS category
FROM parsed
WHERE json_type(doc, ['$.id', '$.symbol', '$.name']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']

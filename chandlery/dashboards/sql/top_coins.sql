-- uses: coin_metadata_refresh
SELECT provider, snapshot_date,
       (row_number() OVER (PARTITION BY provider, snapshot_date ORDER BY market_cap_rank NULLS LAST, coin_id))::INTEGER
           AS place,
       coin_id, symbol, coin_name, market_cap_rank
FROM coin_metadata_refresh QUALIFY place <= 100

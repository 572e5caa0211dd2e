-- uses: coin_listings
SELECT provider, coin_id, snapshot_date, symbol, coin_name, market_cap_rank, category, ingested_at
FROM coin_listings
QUALIFY row_number() OVER (
    PARTITION BY provider, coin_id, snapshot_date ORDER BY ingested_at DESC, snapshot_id DESC
) = 1

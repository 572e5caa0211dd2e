-- uses: coin_listings
SELECT coin_id, symbol, coin_name, market_cap_rank, category, snapshot_date AS updated_at
FROM coin_listings
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY snapshot_date DESC, ingested_at DESC, provider DESC, snapshot_id DESC
) = 1

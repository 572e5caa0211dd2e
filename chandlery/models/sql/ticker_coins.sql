-- The best-ranked coin of each ticker.
-- uses: dim_coin
SELECT symbol AS ticker, coin_id, coin_name, market_cap_rank
FROM dim_coin
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY market_cap_rank NULLS LAST, coin_id) = 1

-- The watchlists after their first refresh.
-- uses: daily_market_scan, ticker_coins, clock
WITH trading AS (
    SELECT * FROM daily_market_scan LEFT JOIN ticker_coins ON ticker = split_part(symbol, '/', 1)
    WHERE quote_volume_24h IS NOT NULL
),
entries(watchlist, exchange, symbol, coin_id, reason, score, priority) AS (
    SELECT 'majors', exchange, symbol, coin_id, 'market_cap_rank', market_cap_rank::DOUBLE, 1
    FROM trading WHERE market_cap_rank <= 20
    UNION ALL SELECT 'high_volatility', exchange, symbol, coin_id, 'volatility_30d', vol_30d_pct, 1
    FROM trading WHERE vol_30d_pct > 60
    UNION ALL SELECT 'research_candidates', exchange, symbol, coin_id, 'breakout', pct_change_24h, 1
    FROM trading WHERE setup = 'near_high_high_vol'
    UNION ALL SELECT 'research_candidates', exchange, symbol, coin_id, 'unusual_volume', volume_zscore, 2
    FROM trading WHERE volume_zscore > 2
    UNION ALL SELECT 'research_candidates', exchange, symbol, coin_id, 'expanding_volatility', vol_ratio, 3
    FROM trading WHERE vol_ratio > 1.5
)
SELECT entries.* EXCLUDE (priority), now_time AS listed_since, now_time AS refreshed_at
FROM entries, clock
QUALIFY priority = min(priority) OVER (PARTITION BY watchlist, exchange, symbol)

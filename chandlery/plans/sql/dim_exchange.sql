SELECT exchange_id, exchange_name, country, updated_at,
       (SELECT count(*) FROM markets WHERE exchange = exchange_id) AS market_count,
       (SELECT count(*) FROM markets WHERE exchange = exchange_id AND is_active) AS active_count
FROM exchanges
QUALIFY row_number() OVER (
    PARTITION BY exchange_id ORDER BY updated_at DESC, exchange_name DESC, country DESC NULLS LAST
) = 1

SELECT exchange, symbol, upper(base_asset || quote_asset) AS socket_symbol,
       regexp_replace(socket_symbol, '^(.+)(USDT|BUSD|USDC|BTC|ETH|BNB)$', '\1/\2', 's') AS stream_symbol,
       CASE stream_symbol WHEN symbol THEN 'same' WHEN socket_symbol THEN 'unsplit' ELSE 'different' END AS verdict
FROM markets

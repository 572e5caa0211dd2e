SELECT topic, reason, date_trunc('hour', moment) AS hour_start, count(*) AS letter_count,
       min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT *, make_timestamp(epoch_us(try_cast(ts_utc AS TIMESTAMPTZ))) AS moment
    FROM dead_letters WHERE regexp_matches(ts_utc, 'T.*(Z|[+-][0-9:]+)$')
)
WHERE moment IS NOT NULL
GROUP BY ALL

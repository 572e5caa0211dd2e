-- Two runs of the regime job: a week ago, and now.
-- uses: clock
SELECT unnest([now_time - INTERVAL 7 DAY, now_time]) AS computed_at FROM clock

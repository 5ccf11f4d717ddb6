SELECT seq, channel, ts, timezone('UTC', arrival_ts) AS arrival_ts,
       (epoch_us(timezone('UTC', arrival_ts)) - epoch_us(ts)) // 1000 AS lag_ms
FROM ({{decoded}})
WHERE ts < timezone('UTC', arrival_ts) - INTERVAL 10 SECOND

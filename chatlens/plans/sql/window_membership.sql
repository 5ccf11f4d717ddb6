SELECT seq, channel,
       make_timestamp(((epoch_us(ts) // 10000000) + k) * 10000000 - 30000000) AS window_start,
       make_timestamp(((epoch_us(ts) // 10000000) + k) * 10000000) AS window_end
FROM ({{decoded}}) d, range(1, 4) r(k)

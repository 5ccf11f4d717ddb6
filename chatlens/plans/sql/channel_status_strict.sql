SELECT channel,
       strftime(make_timestamp(end_us), '%Y%m%d') AS date,
       (end_us // 1000) % 86400000 AS time,
       count(*)::BIGINT AS count,
       arg_max(viewers, struct_pack(t := ts, s := seq)) AS viewers,
       arg_max(game, struct_pack(t := ts, s := seq)) AS game,
       sum(words)::BIGINT AS messageLength,
       make_timestamp(end_us) AS window_end
FROM (
  SELECT d.*, ({{words}}) AS words, ((epoch_us(ts) // 10000000) + k) * 10000000 AS end_us
  FROM ({{decoded}}) d, range(1, 4) r(k)
  WHERE d.decoded
)
GROUP BY channel, end_us

SELECT channel,
       strftime(make_timestamp(end_us), '%Y%m%d') AS date,
       (end_us // 1000) % 86400000 AS time,
       count(*)::BIGINT AS count,
       arg_max(viewers, struct_pack(t := ts, s := seq)) AS viewers,
       arg_max(game, struct_pack(t := ts, s := seq)) AS game,
       sum(words)::BIGINT AS messageLength,
       make_timestamp(end_us) AS window_end
FROM (
  SELECT seq, ts, ({{words}}) AS words, ((epoch_us(ts) // 10000000) + k) * 10000000 AS end_us,
         CASE WHEN bad THEN 'Error' ELSE channel END AS channel,
         CASE WHEN bad THEN 0 ELSE viewers END AS viewers,
         CASE WHEN bad THEN 'Error' ELSE game END AS game
  FROM (SELECT seq, ts, channel, viewers, game,
               CASE WHEN viewers IS NULL OR game IS NULL THEN '' ELSE message END AS message,
               viewers IS NULL OR game IS NULL AS bad
        FROM ({{matched_lines}}) WHERE matched) e, range(1, 4) r(k)
)
GROUP BY channel, end_us

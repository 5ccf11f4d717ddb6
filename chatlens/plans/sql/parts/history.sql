SELECT channel, date, time, count, viewers, game, messageLength,
       timezone('UTC', window_end) AS window_end, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, date, time ORDER BY window_end DESC, batch_id DESC) AS rn
  FROM status_archive
) WHERE rn = 1

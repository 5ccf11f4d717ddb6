SELECT channel, date, time, count, viewers, game, messageLength, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, date, time ORDER BY window_end DESC) AS rn
  FROM (SELECT channel, date, time % 43200000 AS time, count, viewers, game, messageLength, window_end
        FROM ({{status}}))
) WHERE rn = 1

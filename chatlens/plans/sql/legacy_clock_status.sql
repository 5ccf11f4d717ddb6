SELECT channel, date, time % 43200000 AS time, count, viewers, game, messageLength, window_end
FROM ({{status}})

WITH new_rows AS ({{status}}), old_rows AS ({{history}})
SELECT channel, date, time, count, viewers, game, messageLength, window_end, 'new' AS source FROM new_rows
UNION ALL
SELECT o.channel, o.date, o.time, o.count, o.viewers, o.game, o.messageLength, o.window_end, 'old'
FROM old_rows o
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.channel = o.channel AND n.date = o.date AND n.time = o.time)

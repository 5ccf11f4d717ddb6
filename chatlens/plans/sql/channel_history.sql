WITH h AS ({{history}}),
     pick AS (SELECT channel, date FROM h GROUP BY channel, date
              ORDER BY count(*) DESC, channel DESC, date DESC LIMIT 1)
SELECT h.date, h.count, h.time, h.viewers, h.messageLength
FROM h JOIN pick USING (channel, date)

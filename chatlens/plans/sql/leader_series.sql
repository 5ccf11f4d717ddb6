WITH status_rows AS (SELECT * EXCLUDE (batch_id) FROM ({{history}})),
     scores_rows AS ({{scores}}), latest_rows AS ({{latest}}),
     leader AS (SELECT name AS channel FROM ({{boards}}) WHERE board = 'active' AND rank = 1),
     leader_day AS (SELECT s.channel, s.date FROM status_rows s JOIN latest_rows l
                    ON s.channel = l.channel AND s.window_end = l.window_end
                    WHERE s.channel IN (SELECT channel FROM leader))
SELECT h.channel, h.date,
       make_timestamp((epoch_ms(strptime(h.date, '%Y%m%d')::TIMESTAMP) + h.time) * 1000) AS ts,
       h.count::DOUBLE AS value
FROM status_rows h JOIN leader_day d ON h.channel = d.channel AND h.date = d.date

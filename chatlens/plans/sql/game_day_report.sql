SELECT date, game, channels, messages, viewers / 2.0::DOUBLE AS viewer_minutes,
       CASE WHEN viewers > 0 THEN messages * 2.0::DOUBLE / (viewers / 1000.0::DOUBLE)
            WHEN messages > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS engagement,
       CASE WHEN messages > 0 THEN words / messages::DOUBLE
            WHEN words > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS spam
FROM (
  SELECT date, game, count(DISTINCT channel) AS channels, sum(count)::BIGINT AS messages,
         sum(viewers)::DOUBLE AS viewers, sum(messageLength)::DOUBLE AS words
  FROM ({{history}}) WHERE epoch_us(window_end) % 30000000 = 0 GROUP BY date, game
)

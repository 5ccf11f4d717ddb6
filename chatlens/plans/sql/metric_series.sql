SELECT channel, date, ts, metric, value FROM (
  SELECT channel, date,
         make_timestamp((epoch_ms(strptime(date, '%Y%m%d')::TIMESTAMP) + time) * 1000) AS ts,
         count::DOUBLE AS c, viewers::DOUBLE AS v, messageLength::DOUBLE AS w
  FROM ({{history}})
) h, LATERAL (
  SELECT 'viewers' AS metric, v AS value
  UNION ALL SELECT 'activity', c
  UNION ALL SELECT 'engagement', CASE WHEN v = 0 THEN (CASE WHEN c > 0 THEN 'Infinity'::DOUBLE WHEN c < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                                  ELSE (c * 2.0::DOUBLE) / (v / 1000.0::DOUBLE) END
  UNION ALL SELECT 'spam', CASE WHEN c = 0 THEN (CASE WHEN w > 0 THEN 'Infinity'::DOUBLE WHEN w < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                            ELSE w / c END
)

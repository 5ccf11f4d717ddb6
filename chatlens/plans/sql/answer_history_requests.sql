WITH points AS (
  SELECT channel, date, count::DOUBLE AS c, viewers::DOUBLE AS v, messageLength::DOUBLE AS w,
         make_timestamp((epoch_ms(strptime(date, '%Y%m%d')::TIMESTAMP) + time) * 1000) AS ts
  FROM ({{history}})
), newest AS (
  SELECT *, max(ts) OVER (PARTITION BY channel, date) AS newest FROM points
), req AS (
  SELECT request_id, channel,
         coalesce(date, strftime(timezone('UTC', requested_at), '%Y%m%d')) AS date,
         coalesce(metric, 'activity') AS metric, coalesce(span, '10m') AS span
  FROM history_requests
)
SELECT r.request_id, p.ts,
       CASE r.metric
         WHEN 'viewers' THEN p.v
         WHEN 'activity' THEN p.c
         WHEN 'engagement' THEN CASE WHEN p.v = 0 THEN (CASE WHEN p.c > 0 THEN 'Infinity'::DOUBLE WHEN p.c < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                                     ELSE (p.c * 2.0::DOUBLE) / (p.v / 1000.0::DOUBLE) END
         WHEN 'spam' THEN CASE WHEN p.c = 0 THEN (CASE WHEN p.w > 0 THEN 'Infinity'::DOUBLE WHEN p.w < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                               ELSE p.w / p.c END
       END AS value
FROM req r JOIN newest p ON p.channel = r.channel AND p.date = r.date
WHERE r.metric IN ('viewers', 'activity', 'engagement', 'spam')
  AND (r.span = 'day'
       OR (r.span = '10m' AND p.ts >= p.newest - INTERVAL 10 MINUTE)
       OR (r.span = '1h' AND p.ts >= p.newest - INTERVAL 1 HOUR))

WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), states AS ({{roster_after}}),
     earlier AS (SELECT poll_no + 1 AS poll_no, channel, viewers, game, delay FROM states)
SELECT vp.poll_id, vp.poll_no, vp.poll_ts, c.channel, c.change, c.viewers, c.game, c.delay
FROM (
  SELECT s.poll_no, s.channel, CASE WHEN e.channel IS NULL THEN 'inserted' ELSE 'refreshed' END AS change, s.viewers, s.game, s.delay
  FROM states s LEFT JOIN earlier e ON e.poll_no = s.poll_no AND e.channel = s.channel WHERE s.listed_now
  UNION ALL
  SELECT e.poll_no, e.channel, 'evicted', e.viewers, e.game, e.delay
  FROM earlier e LEFT JOIN states s ON e.poll_no = s.poll_no AND e.channel = s.channel WHERE s.channel IS NULL
) c JOIN vp ON vp.poll_no = c.poll_no

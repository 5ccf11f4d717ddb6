WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}}),
     chatters AS (SELECT DISTINCT channel, sender FROM ({{matched_lines}}) WHERE matched AND sender IS NOT NULL),
     totals AS (SELECT channel, count(*) AS n FROM chatters GROUP BY channel)
SELECT channel_a, channel_b, shared, a.n AS chatters_a, b.n AS chatters_b, shared / (a.n + b.n - shared) AS overlap
FROM (
  SELECT x.channel AS channel_a, y.channel AS channel_b, count(*) AS shared
  FROM chatters x JOIN chatters y ON x.sender = y.sender AND x.channel < y.channel GROUP BY ALL
) JOIN totals a ON a.channel = channel_a JOIN totals b ON b.channel = channel_b

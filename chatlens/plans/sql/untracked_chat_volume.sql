WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}})
SELECT channel, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({{matched_lines}}) WHERE reason = 'untracked' GROUP BY channel

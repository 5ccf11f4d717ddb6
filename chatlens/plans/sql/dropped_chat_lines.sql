WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}})
SELECT seq, ts, target, channel, reason FROM ({{matched_lines}}) WHERE NOT matched

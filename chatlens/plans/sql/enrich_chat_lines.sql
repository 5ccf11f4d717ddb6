WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}})
SELECT seq, ts, channel, sender, message, viewers, game, delay FROM ({{matched_lines}}) WHERE matched

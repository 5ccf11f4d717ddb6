SELECT c.seq, timezone('UTC', c.ts) AS ts, c.sender, c.target, c.message, substr(c.target, 2) AS channel,
       v.viewers, v.game, v.delay, v.valid_from IS NOT NULL AS matched,
       CASE WHEN v.valid_from IS NOT NULL THEN NULL
            WHEN (SELECT min(poll_ts) FROM vp) IS NULL OR timezone('UTC', c.ts) < (SELECT min(poll_ts) FROM vp)
            THEN 'no_roster' ELSE 'untracked' END AS reason
FROM chat_lines c
LEFT JOIN versions v
  ON v.channel = substr(c.target, 2) AND v.valid_from <= timezone('UTC', c.ts)
 AND (v.valid_to IS NULL OR timezone('UTC', c.ts) < v.valid_to)

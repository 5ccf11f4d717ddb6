WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}}),
     m AS ({{matched_lines}}),
     intervals AS (SELECT poll_id, poll_no, poll_ts,
                          lead(poll_ts) OVER (ORDER BY poll_no) AS next_ts FROM vp)
SELECT i.poll_id, i.poll_no,
       count(*) FILTER (WHERE m.matched) AS enriched,
       count(*) FILTER (WHERE m.seq IS NOT NULL AND NOT m.matched) AS dropped
FROM intervals i LEFT JOIN m ON m.ts >= i.poll_ts AND (i.next_ts IS NULL OR m.ts < i.next_ts)
GROUP BY i.poll_id, i.poll_no

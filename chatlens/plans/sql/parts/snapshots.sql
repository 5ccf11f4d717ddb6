SELECT poll_id, poll_ts, poll_no, (page_offset + idx)::INTEGER AS position,
       e->>'$.channel.name' AS channel,
       CASE WHEN json_type(e, '$.viewers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.viewers' AS INTEGER) END AS viewers,
       e->>'$.game' AS game,
       CASE WHEN json_type(e, '$.delay') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.delay' AS INTEGER) END AS delay
FROM (
  SELECT p.poll_id, v.poll_ts, v.poll_no, p.page_offset, idx,
         json_extract(p.body, '$.streams[' || idx || ']') AS e
  FROM (SELECT *, unnest(range(entries::BIGINT)) AS idx FROM ({{page_facts}})) p
  JOIN (SELECT poll_id, poll_ts, poll_no FROM ({{polls}}) WHERE valid) v USING (poll_id)
)

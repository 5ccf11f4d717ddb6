SELECT r.poll_id, timezone('UTC', r.poll_ts) AS poll_ts, r.pages, r.entries, r.reason IS NULL AS valid,
       v.poll_no, (v.poll_no // 19)::INTEGER AS epoch,
       CASE WHEN v.poll_no IS NOT NULL THEN v.poll_no % 19 = 0 END AS sweep, r.reason, r.bad_pages
FROM (
  SELECT *, CASE WHEN u THEN 'unparseable' WHEN n THEN 'no_streams' WHEN b THEN 'bad_entry' END AS reason
  FROM (
    SELECT poll_id, min(poll_ts) AS poll_ts, count(*)::INTEGER AS pages, sum(entries)::INTEGER AS entries,
           coalesce(bool_or(fault = 'unparseable'), false) AS u, coalesce(bool_or(fault = 'no_streams'), false) AS n,
           coalesce(bool_or(fault = 'bad_entry'), false) AS b, count(fault)::INTEGER AS bad_pages
    FROM ({{page_facts}}) GROUP BY poll_id
  )
) r
LEFT JOIN (
  SELECT poll_id, row_number() OVER (ORDER BY poll_ts, poll_id)::INTEGER AS poll_no
  FROM (SELECT poll_id, min(poll_ts) AS poll_ts FROM ({{page_facts}}) GROUP BY poll_id
        HAVING count(fault) = 0)
) v USING (poll_id)

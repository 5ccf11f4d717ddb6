WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}),
     after_rows AS ({{roster_after}}),
     removed AS (
       SELECT DISTINCT k.poll_id, l.channel
       FROM vp k JOIN pl l ON l.epoch = (k.poll_no - 1) // 19 AND l.poll_no <= k.poll_no - 1
       WHERE NOT EXISTS (SELECT 1 FROM pl n WHERE n.poll_id = k.poll_id AND n.channel = l.channel)),
     added AS (
       SELECT k.poll_id, n.channel FROM vp k JOIN pl n ON n.poll_id = k.poll_id
       WHERE NOT EXISTS (SELECT 1 FROM pl l WHERE l.channel = n.channel
                         AND l.epoch = (k.poll_no - 1) // 19 AND l.poll_no <= k.poll_no - 1))
SELECT k.poll_id, k.poll_no,
       (SELECT count(*) FROM pl n WHERE n.poll_id = k.poll_id) AS listed,
       (SELECT count(*) FROM added a WHERE a.poll_id = k.poll_id) AS added,
       (SELECT count(*) FROM removed r WHERE r.poll_id = k.poll_id) AS unlisted,
       CASE WHEN k.sweep THEN (SELECT count(*) FROM removed r WHERE r.poll_id = k.poll_id) ELSE 0 END AS evicted,
       (SELECT count(*) FROM after_rows x WHERE x.poll_id = k.poll_id) AS roster_size
FROM vp k

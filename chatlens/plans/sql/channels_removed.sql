WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}})
SELECT DISTINCT k.poll_id, k.poll_no, l.channel, k.sweep AS evicted
FROM vp k JOIN pl l ON l.epoch = (k.poll_no - 1) // 19 AND l.poll_no <= k.poll_no - 1
WHERE NOT EXISTS (SELECT 1 FROM pl n WHERE n.poll_id = k.poll_id AND n.channel = l.channel)

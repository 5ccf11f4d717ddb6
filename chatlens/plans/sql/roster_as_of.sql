WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}})
SELECT r.channel, r.viewers, r.game, r.delay,
       (SELECT v.poll_ts FROM vp v JOIN pl l2 ON l2.poll_id = v.poll_id
         WHERE l2.channel = r.channel AND l2.epoch = k.poll_no // 19 AND l2.poll_no <= k.poll_no
         ORDER BY v.poll_no DESC LIMIT 1) AS since
FROM (SELECT * FROM vp ORDER BY poll_no DESC LIMIT 1) k
JOIN ({{roster_after}}) r ON r.poll_id = k.poll_id

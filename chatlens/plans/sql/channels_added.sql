WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}),
     first_listing AS (
       SELECT poll_id, channel, arg_min(viewers, position) AS viewers, arg_min(game, position) AS game,
              arg_min(delay, position) AS delay
       FROM ({{snapshots}}) GROUP BY poll_id, channel)
SELECT k.poll_id, k.poll_no, f.channel, f.viewers, f.game, f.delay
FROM vp k JOIN first_listing f ON f.poll_id = k.poll_id
WHERE NOT EXISTS (SELECT 1 FROM pl l WHERE l.channel = f.channel
                  AND l.epoch = (k.poll_no - 1) // 19 AND l.poll_no <= k.poll_no - 1)

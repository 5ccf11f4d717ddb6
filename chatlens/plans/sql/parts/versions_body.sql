SELECT l.channel, v.poll_ts AS valid_from,
       (SELECT min(x.poll_ts) FROM vp x
         WHERE x.poll_no > l.poll_no
           AND (x.sweep OR EXISTS (SELECT 1 FROM pl m WHERE m.poll_id = x.poll_id AND m.channel = l.channel))
       ) AS valid_to,
       l.viewers, l.game, l.delay, l.poll_id
FROM pl l JOIN vp v ON v.poll_id = l.poll_id

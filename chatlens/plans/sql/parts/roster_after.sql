SELECT k.poll_id, k.poll_no, l.channel,
       arg_max(l.viewers, l.poll_no) AS viewers, arg_max(l.game, l.poll_no) AS game,
       arg_max(l.delay, l.poll_no) AS delay, max(l.poll_no) = k.poll_no AS listed_now
FROM vp k JOIN pl l ON l.epoch = k.poll_no // 19 AND l.poll_no <= k.poll_no
GROUP BY k.poll_id, k.poll_no, l.channel

SELECT poll_id, poll_no, (poll_no // 19) AS epoch, channel,
       arg_max(viewers, position) AS viewers, arg_max(game, position) AS game, arg_max(delay, position) AS delay
FROM ({{snapshots}}) GROUP BY poll_id, poll_no, channel

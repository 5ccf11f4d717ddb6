SELECT poll_id, channel, min(position) AS position,
       arg_min(viewers, position) AS viewers, arg_min(game, position) AS game, arg_min(delay, position) AS delay,
       count(*)::INTEGER AS listings
FROM ({{snapshots}}) GROUP BY poll_id, channel

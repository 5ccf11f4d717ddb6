SELECT poll_id, channel, count(*)::INTEGER AS listings, min(position) AS first_position,
       max(position) AS last_position, arg_min(viewers, position) AS first_viewers,
       arg_max(viewers, position) AS last_viewers
FROM ({{snapshots}}) GROUP BY poll_id, channel HAVING count(*) >= 2

SELECT channel, date, count(*) AS windows, min(window_end) AS first_end, max(window_end) AS last_end,
       max(viewers) AS peak_viewers, max(count) AS peak_count, arg_max(game, time) AS last_game
FROM ({{history}}) GROUP BY channel, date

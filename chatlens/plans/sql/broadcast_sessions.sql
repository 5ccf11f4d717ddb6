WITH rows AS (
  SELECT *, sum(new) OVER (PARTITION BY channel ORDER BY window_end) AS session FROM (
    SELECT *, CASE WHEN window_end - lag(window_end) OVER (PARTITION BY channel ORDER BY window_end) > INTERVAL 10 MINUTE
                   THEN 1 ELSE 0 END AS new
    FROM ({{history}})))
SELECT channel, min(window_end) - INTERVAL 30 SECOND AS started, max(window_end) AS ended,
       coalesce(sum(count) FILTER (WHERE epoch_us(window_end) % 30000000 = 0), 0)::BIGINT AS messages,
       max(viewers) AS peak_viewers, max(count) AS busiest_count,
       arg_max(window_end, struct_pack(c := count, t := -epoch_us(window_end))) AS busiest_end,
       count(DISTINCT game) AS games
FROM rows GROUP BY channel, session

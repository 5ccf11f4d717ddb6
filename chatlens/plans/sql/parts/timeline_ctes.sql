status_rows AS ({{status}}), scores_rows AS ({{scores}}),
     instants AS (SELECT DISTINCT window_end AS as_of FROM status_rows),
     resets AS (SELECT timezone('UTC', reset_ts) AS reset_ts FROM board_resets),
     cut AS (SELECT i.as_of, (SELECT max(r.reset_ts) FROM resets r WHERE r.reset_ts <= i.as_of) AS r FROM instants i),
     latest AS (
       SELECT * FROM (
         SELECT c.as_of, s.*, row_number() OVER (PARTITION BY c.as_of, s.channel ORDER BY s.window_end DESC) AS rn
         FROM cut c JOIN scores_rows s ON s.window_end <= c.as_of AND (c.r IS NULL OR s.window_end > c.r)
       ) WHERE rn = 1),
     entries AS (
       SELECT as_of, 'viewed' AS board, 0 AS skip, channel, viewer_score AS value FROM latest
       UNION ALL SELECT as_of, 'active', 0, channel, activity_score FROM latest
       UNION ALL SELECT as_of, 'engaged', 1, channel, engagement_score FROM latest
       UNION ALL SELECT as_of, 'spam', 1, channel, spam_score FROM latest)

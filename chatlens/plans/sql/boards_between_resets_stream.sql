WITH status_rows AS ({{status}}), scores_rows AS ({{scores}}),
     resets AS (SELECT reset_id, timezone('UTC', reset_ts) AS reset_ts,
                       row_number() OVER (ORDER BY reset_ts, reset_id)::INTEGER AS period FROM board_resets),
     placed AS (SELECT s.*, (SELECT count(*) FROM resets r WHERE r.reset_ts < s.window_end)::INTEGER + 1 AS period FROM scores_rows s),
     latest AS (
       SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, channel ORDER BY window_end DESC) AS rn FROM placed)
       WHERE rn = 1),
     entries AS (
       SELECT period, 'viewed' AS board, 0 AS skip, channel, viewer_score AS value FROM latest
       UNION ALL SELECT period, 'active', 0, channel, activity_score FROM latest
       UNION ALL SELECT period, 'engaged', 1, channel, engagement_score FROM latest
       UNION ALL SELECT period, 'spam', 1, channel, spam_score FROM latest)
SELECT period, board, (place - skip)::INTEGER AS rank, channel AS name, value, reset_id FROM (
  SELECT *, row_number() OVER (PARTITION BY period, board ORDER BY value DESC, channel DESC) AS place FROM entries
) LEFT JOIN resets USING (period)
WHERE place > skip AND place <= skip + 10

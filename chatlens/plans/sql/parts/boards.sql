SELECT board, (rn - skip)::INTEGER AS rank, channel AS name, value
FROM (
  SELECT board, skip, channel, value,
         row_number() OVER (PARTITION BY board ORDER BY value DESC, channel DESC) AS rn
  FROM (
    SELECT 'viewed' AS board, 0 AS skip, channel, viewer_score AS value FROM latest_rows
    UNION ALL SELECT 'active', 0, channel, activity_score FROM latest_rows
    UNION ALL SELECT 'engaged', 1, channel, engagement_score FROM latest_rows
    UNION ALL SELECT 'spam', 1, channel, spam_score FROM latest_rows
  )
) WHERE rn > skip AND rn <= skip + 10

SELECT poll_id, position, channel, viewers, game, delay FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY position) AS rn FROM ({{snapshots}})
) WHERE rn <= 500

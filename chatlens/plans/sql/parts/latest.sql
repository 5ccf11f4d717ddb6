SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY window_end DESC) AS rn
  FROM scores_rows
) WHERE rn = 1

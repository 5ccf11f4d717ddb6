WITH status_rows AS ({{status}}),
     bounds AS (
       SELECT (SELECT max(window_end) FROM status_rows) AS as_of,
              (SELECT max(timezone('UTC', reset_ts)) FROM board_resets
                WHERE timezone('UTC', reset_ts) <= (SELECT max(window_end) FROM status_rows)) AS r),
     scores_rows AS (
       SELECT s.* FROM ({{scores}}) s, bounds b
       WHERE s.window_end <= b.as_of AND (b.r IS NULL OR s.window_end > b.r))
{{latest}}

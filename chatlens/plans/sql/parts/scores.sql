SELECT channel, window_end,
       viewers::DOUBLE AS viewer_score,
       count::DOUBLE AS activity_score,
       CASE WHEN viewers = 0 THEN 'Infinity'::DOUBLE
            ELSE floor((count::DOUBLE * 2.0::DOUBLE) / (viewers::DOUBLE / 1000.0::DOUBLE)) END AS engagement_score,
       floor(messageLength::DOUBLE / count::DOUBLE) AS spam_score
FROM status_rows

SELECT seq, arrival_ts, ts, decoded,
       CASE WHEN decoded THEN ch ELSE 'Error' END AS channel,
       CASE WHEN decoded THEN vw ELSE 0 END AS viewers,
       CASE WHEN decoded THEN gm ELSE 'Error' END AS game,
       CASE WHEN decoded THEN msg ELSE '' END AS message
FROM (
  SELECT seq, arrival_ts,
         coalesce(CASE WHEN json_type(doc, '$.Time') = 'VARCHAR'
                        AND regexp_full_match(doc->>'$.Time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                       THEN TRY_CAST(rtrim(doc->>'$.Time', 'Z') AS TIMESTAMP) END,
                  timezone('UTC', arrival_ts)) AS ts,
         doc->>'$.Channel' AS ch, doc->>'$.Game' AS gm, doc->>'$.Message' AS msg, vw,
         coalesce(json_type(doc, '$.Channel') = 'VARCHAR' AND json_type(doc, '$.Game') = 'VARCHAR'
                  AND json_type(doc, '$.Message') = 'VARCHAR' AND vw IS NOT NULL, false) AS decoded
  FROM (
    SELECT seq, arrival_ts, doc,
           CASE WHEN json_type(doc, '$.Viewers') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(trunc(TRY_CAST(doc->>'$.Viewers' AS DOUBLE)) AS INTEGER)
                WHEN json_type(doc, '$.Viewers') = 'VARCHAR'
                     AND regexp_full_match(doc->>'$.Viewers', '[+-]?[0-9]+')
                THEN TRY_CAST(doc->>'$.Viewers' AS INTEGER) END AS vw
    FROM (SELECT seq, arrival_ts, value::JSON AS doc FROM ({{envelope_docs}}) WHERE reason IS NULL)
  )
)

WITH status_rows AS (SELECT * EXCLUDE (batch_id) FROM ({{history}})),
     scores_rows AS ({{scores}}), latest_rows AS ({{latest}})
{{boards}}

WITH status_rows AS ({{status}}), scores_rows AS ({{scores}}), latest_rows AS ({{latest}})
{{boards}}

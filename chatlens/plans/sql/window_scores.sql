WITH status_rows AS ({{status}})
{{scores}}

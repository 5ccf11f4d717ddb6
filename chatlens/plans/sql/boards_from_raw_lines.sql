WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}}),
     status_rows AS ({{raw_status}}), scores_rows AS ({{scores}}), latest_rows AS ({{latest}})
{{boards}}

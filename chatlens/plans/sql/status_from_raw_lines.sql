WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}}), versions AS ({{versions_body}})
{{raw_status}}

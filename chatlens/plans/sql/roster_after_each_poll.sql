WITH vp AS ({{valid_polls}}), pl AS ({{poll_listings}})
{{roster_after}}

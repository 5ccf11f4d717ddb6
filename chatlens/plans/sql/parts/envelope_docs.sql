SELECT e.*,
       CASE WHEN NOT json_valid(e.value) THEN 'invalid_json'
            WHEN json_type(e.value) <> 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(e.value)) <> len(list_distinct(json_keys(e.value))) THEN 'duplicate_key'
       END AS reason
FROM chat_envelopes e

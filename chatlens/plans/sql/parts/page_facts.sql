SELECT poll_id, poll_ts, page_offset, body,
       CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
            WHEN json_type(body, '$.streams') IS DISTINCT FROM 'ARRAY' THEN 'no_streams'
            WHEN list_bool_or(list_transform(json_extract(body, '$.streams[*]'),
                     lambda e: coalesce(json_type(e, '$.channel.name') <> 'VARCHAR' OR (e->>'$.channel.name') = '', true)))
            THEN 'bad_entry' END AS fault,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.streams') = 'ARRAY'
            THEN json_array_length(body, '$.streams') ELSE 0 END AS entries
FROM directory_pages

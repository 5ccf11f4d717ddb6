SELECT poll_id, poll_ts, reason, bad_pages FROM ({{polls}}) WHERE NOT valid

SELECT seq, slot, slot_offset, timezone('UTC', arrival_ts) AS arrival_ts, value, reason
FROM ({{envelope_docs}}) WHERE reason IS NOT NULL

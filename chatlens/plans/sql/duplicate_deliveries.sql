SELECT value, count(*) AS deliveries, min(seq) AS first_seq,
       timezone('UTC', min(arrival_ts)) AS first_arrival, timezone('UTC', max(arrival_ts)) AS last_arrival
FROM chat_envelopes GROUP BY value HAVING count(*) >= 2

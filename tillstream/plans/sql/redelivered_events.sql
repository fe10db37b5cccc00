SELECT event_id, min(transaction_id) AS transaction_id, CAST(count(*) AS BIGINT) AS deliveries,
  min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival FROM pos_changes GROUP BY event_id HAVING count(*) >= 2

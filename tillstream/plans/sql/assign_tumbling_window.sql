SELECT event_id, event_ts, time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end FROM pos_changes

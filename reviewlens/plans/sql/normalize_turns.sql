SELECT turn_id, ts, coalesce(from_number, '') AS caller, coalesce(to_number, '') AS line,
         coalesce(speech, '') AS speech
  FROM dialog_turn
  QUALIFY row_number() OVER (PARTITION BY turn_id ORDER BY received_at) = 1

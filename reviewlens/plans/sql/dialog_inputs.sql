WITH t AS (
  SELECT turn_id, ts, coalesce(from_number, '') AS caller, coalesce(to_number, '') AS line,
         coalesce(speech, '') AS speech
  FROM dialog_turn
  QUALIFY row_number() OVER (PARTITION BY turn_id ORDER BY received_at) = 1
), d AS (
  SELECT phone, name, email FROM caller_directory WHERE phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY name NULLS FIRST, email NULLS FIRST) = 1
)
SELECT t.turn_id, t.speech <> '' AS has_speech,
       CASE WHEN t.speech <> '' THEN t.speech
            ELSE 'Email is ' || CASE WHEN d.phone IS NULL THEN '' ELSE coalesce(d.email, '') END
                 || ' and User is ' || CASE WHEN d.phone IS NULL THEN 'Sir' ELSE coalesce(d.name, '') END
       END AS input_text
FROM t LEFT JOIN d ON t.caller = d.phone AND t.caller <> ''

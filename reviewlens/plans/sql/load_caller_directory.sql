SELECT phone, name, email FROM caller_directory WHERE phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY name NULLS FIRST, email NULLS FIRST) = 1

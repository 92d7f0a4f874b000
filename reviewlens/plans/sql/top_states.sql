SELECT CAST(row_number() OVER (ORDER BY count DESC, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, count
FROM (SELECT state, count(*) AS count FROM business GROUP BY state)
QUALIFY rank <= 5

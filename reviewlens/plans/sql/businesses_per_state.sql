SELECT state, count(*) AS count
FROM business
GROUP BY state

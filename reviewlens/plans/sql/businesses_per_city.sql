SELECT city, count(*) AS count
FROM business
WHERE state = 'GA'
GROUP BY city

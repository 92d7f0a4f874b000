SELECT business_id, count(*) AS count
FROM tip
GROUP BY business_id
HAVING count(*) > 1

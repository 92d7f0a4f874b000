SELECT compliment_count, count(*) AS count
FROM tip
WHERE compliment_count > 0
GROUP BY compliment_count

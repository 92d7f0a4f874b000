SELECT business_id, stars, count(*) AS count
FROM business
GROUP BY business_id, stars

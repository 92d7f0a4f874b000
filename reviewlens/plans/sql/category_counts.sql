SELECT categories, count(*) AS count
FROM business
GROUP BY categories

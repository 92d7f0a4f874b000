SELECT categories, count(*) AS count
FROM business
WHERE contains(categories, 'Auto')
GROUP BY categories

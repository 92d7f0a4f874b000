-- nested: struct columns in the result
SELECT categories, name, stars, hours, count(*) AS count
FROM business
WHERE state = 'NV' AND city = 'North Las Vegas' AND stars >= 4
  AND contains(categories, 'Mexican')
GROUP BY categories, name, stars, hours

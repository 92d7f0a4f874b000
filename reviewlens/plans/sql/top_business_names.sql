WITH groups AS (
  SELECT categories, name, stars, hours, count(*) AS count
  FROM business
  WHERE state = 'NV' AND city = 'North Las Vegas' AND stars >= 4
    AND contains(categories, 'Mexican')
  GROUP BY categories, name, stars, hours
)
SELECT CAST(row_number() OVER (
         ORDER BY stars DESC, count DESC, name, categories,
                  hours IS NOT NULL, hours.Monday NULLS FIRST, hours.Tuesday NULLS FIRST,
                  hours.Wednesday NULLS FIRST, hours.Thursday NULLS FIRST,
                  hours.Friday NULLS FIRST, hours.Saturday NULLS FIRST,
                  hours.Sunday NULLS FIRST) AS INTEGER) AS rank,
       name, stars
FROM groups
QUALIFY rank <= 3

WITH tagged AS (
  SELECT DISTINCT rid, city, name, stars,
         regexp_replace(t, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS tag
  FROM (SELECT row_number() OVER () AS rid, * FROM business
        WHERE stars >= 4 AND city IS NOT NULL AND categories IS NOT NULL),
       unnest(string_split(categories, ',')) AS u(t)
), groups AS (
  SELECT city, tag, name, stars, count(*) AS count
  FROM tagged WHERE tag <> ''
  GROUP BY city, tag, name, stars
)
SELECT city, tag,
       CAST(row_number() OVER (PARTITION BY city, tag ORDER BY stars DESC, count DESC, name)
            AS INTEGER) AS rank,
       name, stars, count
FROM groups
QUALIFY rank <= 3

WITH tags AS (
  SELECT DISTINCT business_id,
         regexp_replace(t, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS tag
  FROM business, unnest(string_split(categories, ',')) AS u(t)
  WHERE categories IS NOT NULL AND business_id IS NOT NULL
)
SELECT tag, count(*) AS businesses
FROM tags
WHERE tag <> ''
GROUP BY tag

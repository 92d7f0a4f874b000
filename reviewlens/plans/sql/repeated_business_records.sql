WITH records AS (
  SELECT business_id, count(*) AS n
  FROM business
  GROUP BY business_id, name, address, city, state, postal_code, latitude, longitude, stars,
           is_open, categories, attributes, hours
)
SELECT business_id, sum(n)::BIGINT AS records, count(*) AS variants
FROM records
GROUP BY business_id
HAVING sum(n) >= 2

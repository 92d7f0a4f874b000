-- tolerance: distances are computed doubles
WITH tagged AS (
  SELECT business_id, latitude AS lat, longitude AS lon, is_open, stars,
    trim(unnest(string_split(categories, ',')), E' \t\n\r') AS tag
  FROM business
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), closed AS (
  SELECT business_id FROM business GROUP BY 1 HAVING max(coalesce(is_open, 0) = 1) = false
), pairs AS (
  SELECT a.business_id, a.tag, b.business_id AS other,
    min(2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(a.lat - b.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS km
  FROM tagged a JOIN closed ON a.business_id = closed.business_id
  JOIN tagged b ON a.tag = b.tag AND b.is_open = 1 AND b.stars >= 4
  WHERE a.tag <> '' GROUP BY 1, 2, 3
)
SELECT business_id, tag, rank, other AS other_business_id, km AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id, tag ORDER BY km, other) AS rank FROM pairs
) WHERE rank <= 3

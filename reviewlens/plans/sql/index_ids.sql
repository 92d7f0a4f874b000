WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), counts AS (
  SELECT 'user_id' AS "column", user_id AS id, count(*) AS count FROM triples GROUP BY user_id
  UNION ALL
  SELECT 'business_id', business_id, count(*) FROM triples GROUP BY business_id
)
SELECT "column", id,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, id) - 1 AS INTEGER) AS idx,
       count
FROM counts

WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), u AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_id_index
  FROM triples GROUP BY user_id
), b AS (
  SELECT business_id,
         CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) - 1 AS INTEGER) AS business_id_index
  FROM triples GROUP BY business_id
)
SELECT review_id, user_id, business_id, stars, user_id_index, business_id_index
FROM triples JOIN u USING (user_id) JOIN b USING (business_id)

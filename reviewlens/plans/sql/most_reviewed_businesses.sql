WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), counts AS (
  SELECT business_id, count(*) AS reviews FROM triples GROUP BY business_id
), best AS (
  SELECT CAST(row_number() OVER (ORDER BY reviews DESC, business_id) AS INTEGER) AS rank, *
  FROM counts QUALIFY rank <= 10
)
SELECT rank, business_id,
       (SELECT min(name) FROM business b WHERE b.business_id = best.business_id) AS name,
       reviews
FROM best

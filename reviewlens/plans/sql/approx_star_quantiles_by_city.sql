WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), places AS (SELECT DISTINCT business_id, state, city FROM business),
hist AS (
  SELECT p.state, p.city, t.stars, count(*) AS n
  FROM triples t JOIN places p USING (business_id)
  GROUP BY p.state, p.city, t.stars
), cum AS (
  SELECT *, sum(n) OVER (PARTITION BY state, city ORDER BY stars) AS c,
         sum(n) OVER (PARTITION BY state, city) AS size
  FROM hist
)
SELECT state, city, CAST(max(size) AS BIGINT) AS reviews,
       min(stars) FILTER (WHERE c >= 0.5 * size) AS p50,
       min(stars) FILTER (WHERE c >= 0.9 * size) AS p90
FROM cum
GROUP BY state, city

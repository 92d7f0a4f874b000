-- tolerance: computed doubles
WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), dated AS (
  SELECT t.*, d.parsed_at
  FROM triples t
  JOIN (SELECT DISTINCT review_id, CASE WHEN try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19 THEN date END AS parsed_at FROM review) d
    USING (review_id)
)
SELECT business_id, CAST(substr(parsed_at, 1, 7) || '-01' AS DATE) AS month, count(*) AS reviews,
       avg(stars) AS mean_stars, avg(CASE WHEN stars > 3 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM dated
GROUP BY business_id, CAST(substr(parsed_at, 1, 7) || '-01' AS DATE)

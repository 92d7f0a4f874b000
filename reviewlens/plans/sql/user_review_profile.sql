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
), per AS (
  SELECT user_id, count(*) AS reviews, avg(stars) AS mean_stars,
         count(DISTINCT business_id) AS businesses, min(parsed_at) AS first_review, max(parsed_at) AS last_review
  FROM dated GROUP BY user_id
)
SELECT u.user_id, u.name, u.fans, coalesce(p.reviews, 0) AS reviews, p.mean_stars,
       coalesce(p.businesses, 0) AS businesses, p.first_review, p.last_review
FROM users u LEFT JOIN per p USING (user_id)
WHERE u.user_id IS NOT NULL

-- tolerance: computed doubles
WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), places AS (SELECT DISTINCT business_id, state FROM business)
SELECT p.state, count(DISTINCT p.business_id) AS businesses, count(t.review_id) AS reviews,
       avg(t.stars) AS mean_stars
FROM places p LEFT JOIN triples t USING (business_id)
GROUP BY p.state

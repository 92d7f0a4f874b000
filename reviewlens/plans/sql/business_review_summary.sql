-- tolerance: computed doubles
WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), listed AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL)
SELECT l.business_id, count(t.review_id) AS reviews, avg(t.stars) AS mean_stars,
       CASE WHEN count(t.review_id) > 0
            THEN count(*) FILTER (WHERE t.stars > 3) / count(t.review_id) END AS positive_share
FROM listed l LEFT JOIN triples t USING (business_id)
GROUP BY l.business_id

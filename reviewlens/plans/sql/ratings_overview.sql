-- tolerance: computed doubles
WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
)
SELECT count(*) AS ratings,
       count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS businesses,
       count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT business_id)) AS density,
       avg(stars) AS mean_stars,
       stddev_samp(stars) AS stddev_stars,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM triples GROUP BY user_id)) AS max_per_user,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM triples GROUP BY business_id)) AS max_per_business
FROM triples

-- tolerance: computed doubles
WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
), split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS BIGINT) % 100 < 80
                  THEN 'train' ELSE 'test' END AS split
  FROM triples
), g AS (SELECT avg(stars) AS g FROM split WHERE split = 'train'),
per AS (SELECT business_id, avg(stars) AS p FROM split WHERE split = 'train' GROUP BY business_id),
scored AS (
  SELECT t.stars, per.p IS NULL AS fallback, coalesce(per.p, (SELECT g FROM g)) AS prediction
  FROM split t LEFT JOIN per USING (business_id)
  WHERE t.split = 'test'
)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE fallback) AS fallback_rows,
       sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse
FROM scored

WITH triples AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5
)
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS BIGINT) % 100 < 80
                  THEN 'train' ELSE 'test' END AS split
  FROM triples

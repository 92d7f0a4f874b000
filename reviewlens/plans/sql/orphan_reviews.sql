WITH r AS (SELECT DISTINCT review_id, user_id, business_id FROM review),
flags AS (
  SELECT review_id,
         business_id IS NOT NULL
           AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
           AS missing_business,
         user_id IS NOT NULL
           AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS missing_user
  FROM r
)
SELECT * FROM flags WHERE missing_business OR missing_user

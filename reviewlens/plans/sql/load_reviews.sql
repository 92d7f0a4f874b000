SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM review
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND stars BETWEEN 1 AND 5

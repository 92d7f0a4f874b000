SELECT review_id, business_id, stars, stars > 3 AS Positive_Review
FROM review

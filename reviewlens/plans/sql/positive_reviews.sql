SELECT business_id, text
FROM review
WHERE stars > 3

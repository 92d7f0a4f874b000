SELECT r.business_id, b.name, r.text
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE r.stars > 3

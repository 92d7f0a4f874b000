SELECT 'review' AS dataset, least(200, count(*)) AS rows FROM review
UNION ALL
SELECT 'users', least(200, count(*)) FROM users
UNION ALL
SELECT 'business', least(200, count(*)) FROM business

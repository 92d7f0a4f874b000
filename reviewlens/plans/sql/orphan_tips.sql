SELECT business_id, count(*) AS tips
FROM tip
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
GROUP BY business_id

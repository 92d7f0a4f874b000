WITH top AS (
  SELECT business_id FROM tip WHERE business_id IS NOT NULL
  GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
)
SELECT b.business_id, b.name
FROM business b JOIN top USING (business_id)

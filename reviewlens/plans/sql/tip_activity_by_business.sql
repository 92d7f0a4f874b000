WITH per AS (
  SELECT business_id, count(*) AS tips, count(*) FILTER (WHERE compliment_count > 0) AS complimented,
         count(DISTINCT user_id) AS tippers
  FROM tip GROUP BY business_id
), listed AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL)
SELECT l.business_id, coalesce(tips, 0) AS tips, coalesce(complimented, 0) AS complimented,
       coalesce(tippers, 0) AS tippers
FROM listed l LEFT JOIN per USING (business_id)

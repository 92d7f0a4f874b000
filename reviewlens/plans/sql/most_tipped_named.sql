WITH counts AS (
  SELECT business_id, count(*) AS tips,
         count(*) FILTER (WHERE compliment_count > 0) AS complimented
  FROM tip GROUP BY business_id
), best AS (
  SELECT CAST(row_number() OVER (ORDER BY tips DESC, business_id ASC NULLS LAST) AS INTEGER)
           AS rank, *
  FROM counts QUALIFY rank <= 20
)
SELECT rank, business_id,
       (SELECT min(name) FROM business b WHERE b.business_id = best.business_id) AS name,
       tips, complimented
FROM best

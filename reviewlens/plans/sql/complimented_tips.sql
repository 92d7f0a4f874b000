WITH top AS (
  SELECT business_id FROM tip WHERE business_id IS NOT NULL
  GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY compliment_count DESC, text ASC NULLS LAST) AS INTEGER)
         AS rank,
       text, compliment_count
FROM tip JOIN top USING (business_id)
WHERE compliment_count > 0
QUALIFY rank <= 3

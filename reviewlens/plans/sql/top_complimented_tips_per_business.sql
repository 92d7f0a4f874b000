SELECT business_id,
       CAST(row_number() OVER (PARTITION BY business_id
                               ORDER BY compliment_count DESC, text ASC NULLS LAST) AS INTEGER)
         AS rank,
       text, compliment_count
FROM tip
WHERE compliment_count > 0
QUALIFY rank <= 3

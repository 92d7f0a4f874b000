SELECT DISTINCT business_id, user_id, text, date, compliment_count
FROM tip
WHERE business_id IS NOT NULL AND (compliment_count IS NULL OR compliment_count >= 0)

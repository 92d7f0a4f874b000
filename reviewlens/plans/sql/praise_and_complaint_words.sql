WITH texts AS (
  SELECT DISTINCT review_id, business_id, stars > 3 AS good, text FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars BETWEEN 1 AND 5 AND text IS NOT NULL
), sizes AS (
  SELECT business_id, count(*) FILTER (good) AS p, count(*) FILTER (NOT good) AS n FROM texts GROUP BY 1
), words AS (
  SELECT DISTINCT review_id, business_id, good, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS word
  FROM texts
), counts AS (
  SELECT business_id, word, count(*) FILTER (good) AS pos, count(*) FILTER (NOT good) AS neg FROM words GROUP BY 1, 2
), leads AS (
  SELECT counts.*, pos * n - neg * p AS lead FROM counts JOIN sizes USING (business_id) WHERE p > 0 AND n > 0
), ranked AS (
  SELECT *, CASE WHEN lead > 0 THEN 'praise' ELSE 'complaint' END AS side,
    row_number() OVER (PARTITION BY business_id, lead > 0 ORDER BY abs(lead) DESC, word) AS rank
  FROM leads WHERE lead <> 0
)
SELECT business_id, side, rank, word, pos AS positive_reviews, neg AS negative_reviews FROM ranked WHERE rank <= 10

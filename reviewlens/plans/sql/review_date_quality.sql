SELECT business_id, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL OR date = '') AS missing_date,
       count(*) FILTER (WHERE date IS NOT NULL AND date <> ''
                          AND (try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
                               OR length(date) <> 19)) AS bad_date,
       min(CASE WHEN try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19
                THEN date END) AS earliest,
       max(CASE WHEN try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19
                THEN date END) AS latest
FROM review
WHERE business_id IS NOT NULL
GROUP BY business_id

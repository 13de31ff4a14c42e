-- Raw lines the cleaner rejects: no readable polarity, or a label other than 0 and 1.
WITH parsed AS (
    SELECT file_name,
           line_no,
           value,
           CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
                THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
    FROM raw_posts
)
SELECT file_name,
       line_no,
       value,
       CASE WHEN polarity IS NULL THEN 'no_polarity' ELSE 'bad_label' END AS reason
FROM parsed
WHERE polarity IS NULL OR floor(polarity / 4) NOT IN (0, 1)

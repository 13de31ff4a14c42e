-- Polarity digit and its class label (polarity divided by 4, rounded down).
WITH parsed AS (
    SELECT file_name,
           line_no,
           CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
                THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
    FROM raw_posts
)
SELECT file_name, line_no, polarity, CAST(floor(polarity / 4) AS INTEGER) AS label
FROM parsed

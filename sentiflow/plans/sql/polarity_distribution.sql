-- Raw lines per polarity digit (null for unreadable lines), with the label.
WITH parsed AS (
    SELECT CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
                THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
    FROM raw_posts
)
SELECT polarity, CAST(floor(polarity / 4) AS INTEGER) AS label, count(*) AS rows
FROM parsed
GROUP BY polarity

-- Post ids (second comma field, enclosing quotes removed) that accepted raw
-- lines label both 0 and 1, with their line counts per label.
WITH parsed AS (
    SELECT value,
           CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
                THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
    FROM raw_posts
),
accepted AS (
    SELECT nullif(regexp_replace(string_split(value, ',')[2], '(?s)^"(.*)"\z', '\1'), '') AS post_id,
           CAST(floor(polarity / 4) AS INTEGER) AS label
    FROM parsed
    WHERE polarity IS NOT NULL AND floor(polarity / 4) IN (0, 1)
)
SELECT post_id,
       count(*) AS lines,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) AS positives
FROM accepted
WHERE post_id IS NOT NULL
GROUP BY post_id
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0

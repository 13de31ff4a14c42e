-- Polarity digit: second character of the first comma field, if an ASCII digit.
SELECT file_name,
       line_no,
       CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
            THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
FROM raw_posts

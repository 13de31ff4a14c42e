-- Accepted posts per label and how many of them clean to an empty sentence.
-- A token survives cleaning when, lowercased, it holds neither 'http' nor '@'
-- and keeps at least one letter after trimming to its letter span.
WITH parsed AS (
    SELECT value,
           CASE WHEN regexp_matches(substring(split_part(value, ',', 1), 2, 1), '^[0-9]$')
                THEN CAST(substring(split_part(value, ',', 1), 2, 1) AS INTEGER) END AS polarity
    FROM raw_posts
),
accepted AS (
    SELECT CAST(floor(polarity / 4) AS INTEGER) AS label,
           CASE WHEN len(string_split(value, ',')) < 6 THEN ''
                ELSE array_to_string(string_split(value, ',')[6:], ' ') END AS text
    FROM parsed
    WHERE polarity IS NOT NULL AND floor(polarity / 4) IN (0, 1)
),
cleaned AS (
    SELECT label,
           list_filter(
               list_transform(
                   list_filter(
                       regexp_split_to_array(
                           lower(text),
                           '[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                       lambda t: t <> '' AND NOT contains(t, 'http') AND NOT contains(t, '@')),
                   lambda t: regexp_extract(t, '(?s)\pL(?:.*\pL)?', 0)),
               lambda t: t <> '') AS tokens
    FROM accepted
)
SELECT label, count(*) AS rows, count(*) FILTER (WHERE len(tokens) = 0) AS empty
FROM cleaned
GROUP BY label

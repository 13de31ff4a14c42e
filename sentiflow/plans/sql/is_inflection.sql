-- Whether normalised a is normalised b, or b plus one inflection ending.
-- Normalising lowercases a word and cuts it to its letter span.
WITH normalised AS (
    SELECT pair_id,
           a,
           b,
           regexp_extract(lower(a), '(?s)\pL(?:.*\pL)?', 0) AS na,
           regexp_extract(lower(b), '(?s)\pL(?:.*\pL)?', 0) AS nb
    FROM word_pairs
)
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            ELSE na = nb OR na IN (nb || '''s', nb || 's', nb || 'es', nb || 'ing', nb || 'ed', nb || 'd')
       END AS is_inflection
FROM normalised

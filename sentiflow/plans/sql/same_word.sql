-- Whether either word of a pair is an inflection of the other.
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
            ELSE na = nb
                 OR na IN (nb || '''s', nb || 's', nb || 'es', nb || 'ing', nb || 'ed', nb || 'd')
                 OR nb IN (na || '''s', na || 's', na || 'es', na || 'ing', na || 'ed', na || 'd')
       END AS same
FROM normalised

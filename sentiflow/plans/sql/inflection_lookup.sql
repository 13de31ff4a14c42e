-- First word list entry (smallest pos) that is the same word as a up to
-- inflection, found by testing every (word, entry) pair.
WITH entries AS (
    SELECT pos,
           regexp_replace(
               entry,
               '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS trimmed,
           regexp_extract(lower(entry), '(?s)\pL(?:.*\pL)?', 0) AS ne
    FROM word_list
),
words AS (
    SELECT pair_id, a, regexp_extract(lower(a), '(?s)\pL(?:.*\pL)?', 0) AS na
    FROM word_pairs
),
matches AS (
    SELECT w.pair_id, e.pos, e.trimmed
    FROM words w
    JOIN entries e
      ON w.na = e.ne
      OR w.na IN (e.ne || '''s', e.ne || 's', e.ne || 'es', e.ne || 'ing', e.ne || 'ed', e.ne || 'd')
      OR e.ne IN (w.na || '''s', w.na || 's', w.na || 'es', w.na || 'ing', w.na || 'ed', w.na || 'd')
    WHERE w.a IS NOT NULL
)
SELECT w.pair_id, arg_min(m.trimmed, m.pos) AS match
FROM words w
LEFT JOIN matches m ON m.pair_id = w.pair_id
GROUP BY w.pair_id

-- Usable lines of exported score files. Line 1 of each file is its header;
-- label and score are taken by header position from space-trimmed,
-- quote-unwrapped comma fields, and must parse as a 0/1 label and a finite
-- decimal or exponent number.
WITH fields AS (
    SELECT file_name,
           line_no,
           value,
           list_transform(
               string_split(value, ','),
               lambda f: trim(CASE WHEN length(trim(f)) >= 2
                                        AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
                                   THEN substring(trim(f), 2, length(trim(f)) - 2)
                                   ELSE trim(f) END)) AS parts
    FROM score_lines
),
headers AS (
    SELECT file_name,
           parts AS header,
           list_position(parts, 'label') AS label_pos,
           list_position(parts, 'score') AS score_pos
    FROM fields
    WHERE line_no = 1
),
data AS (
    SELECT d.file_name,
           d.line_no,
           d.value,
           d.parts,
           h.header,
           d.parts[h.label_pos] AS label_txt,
           d.parts[h.score_pos] AS score_txt
    FROM fields d
    JOIN headers h ON h.file_name = d.file_name
    WHERE d.line_no > 1 AND h.label_pos > 0 AND h.score_pos > 0
),
parsed AS (
    SELECT file_name,
           line_no,
           value,
           parts,
           header,
           CASE WHEN regexp_matches(label_txt, '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(label_txt AS DOUBLE) END AS label_num,
           CASE WHEN regexp_matches(score_txt, '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(score_txt AS DOUBLE) END AS score_num
    FROM data
)
SELECT file_name, line_no, CAST(label_num AS INTEGER) AS label, score_num AS score
FROM parsed
WHERE trim(value) <> ''
  AND parts <> header
  AND label_num IN (0, 1)
  AND isfinite(score_num)

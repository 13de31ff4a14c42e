-- Data lines of exported score files that are not usable, with the first
-- reason that applies: no header line, header without label or score, empty
-- line, a repeat of the header, a label other than 0/1, or a score that is not
-- a finite decimal or exponent number.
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
           h.label_pos,
           h.score_pos,
           d.parts[h.label_pos] AS label_txt,
           d.parts[h.score_pos] AS score_txt
    FROM fields d
    LEFT JOIN headers h ON h.file_name = d.file_name
    WHERE d.line_no > 1
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(label_txt, '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(label_txt AS DOUBLE) END AS label_num,
           CASE WHEN regexp_matches(score_txt, '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(score_txt AS DOUBLE) END AS score_num
    FROM data
),
reasons AS (
    SELECT file_name,
           line_no,
           value,
           CASE WHEN header IS NULL THEN 'no_header'
                WHEN label_pos IS NULL OR score_pos IS NULL THEN 'no_columns'
                WHEN trim(value) = '' THEN 'empty'
                WHEN parts = header THEN 'header'
                WHEN label_num IS NULL OR label_num NOT IN (0, 1) THEN 'bad_label'
                WHEN score_num IS NULL OR isnan(score_num) OR isinf(score_num) THEN 'bad_score'
           END AS reason
    FROM parsed
)
SELECT file_name, line_no, value, reason
FROM reasons
WHERE reason IS NOT NULL

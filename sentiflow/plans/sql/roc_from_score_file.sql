-- ROC curve for class 0 of each exported score file: the usable lines of
-- scan_scores, label 0 positive, one point per distinct score (descending),
-- a point between two equal steps dropped, and the origin at +Infinity first.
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
),
usable AS (
    SELECT file_name, score_num AS score, label_num = 0 AS positive
    FROM parsed
    WHERE trim(value) <> ''
      AND parts <> header
      AND label_num IN (0, 1)
      AND isfinite(score_num)
),
counts AS (
    SELECT file_name,
           score,
           count(*) FILTER (WHERE positive) AS p,
           count(*) FILTER (WHERE NOT positive) AS n
    FROM usable
    WHERE score IS NOT NULL
    GROUP BY file_name, score
),
running AS (
    SELECT file_name,
           score,
           p,
           n,
           sum(p) OVER upto AS tps,
           sum(n) OVER upto AS fps,
           sum(p) OVER (PARTITION BY file_name) AS tot_p,
           sum(n) OVER (PARTITION BY file_name) AS tot_n,
           row_number() OVER (PARTITION BY file_name ORDER BY score DESC) AS idx,
           lead(p) OVER (PARTITION BY file_name ORDER BY score DESC) AS next_p,
           lead(n) OVER (PARTITION BY file_name ORDER BY score DESC) AS next_n
    FROM counts
    WINDOW upto AS (PARTITION BY file_name ORDER BY score DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (
    SELECT *
    FROM running
    WHERE tot_p > 0 AND tot_n > 0
      AND (idx = 1 OR next_p IS NULL OR p <> next_p OR n <> next_n)
)
SELECT file_name, CAST('Infinity' AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM kept
WHERE idx = 1
UNION ALL
SELECT file_name,
       score AS threshold,
       CAST(fps AS DOUBLE) / CAST(tot_n AS DOUBLE) AS fpr,
       CAST(tps AS DOUBLE) / CAST(tot_p AS DOUBLE) AS tpr
FROM kept

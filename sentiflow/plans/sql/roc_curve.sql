-- ROC curve per run for class 0: one point per distinct score (descending),
-- a point between two equal steps dropped, and the origin at +Infinity first.
WITH scored AS (
    SELECT run_id,
           CASE WHEN probability IS NULL THEN raw_prediction[1] ELSE probability[1] END AS score,
           label = 0 AS positive
    FROM predictions
),
counts AS (
    SELECT run_id,
           score,
           count(*) FILTER (WHERE positive) AS p,
           count(*) FILTER (WHERE NOT positive) AS n
    FROM scored
    WHERE score IS NOT NULL
    GROUP BY run_id, score
),
running AS (
    SELECT run_id,
           score,
           p,
           n,
           sum(p) OVER upto AS tps,
           sum(n) OVER upto AS fps,
           sum(p) OVER (PARTITION BY run_id) AS tot_p,
           sum(n) OVER (PARTITION BY run_id) AS tot_n,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS idx,
           lead(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_p,
           lead(n) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_n
    FROM counts
    WINDOW upto AS (PARTITION BY run_id ORDER BY score DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (
    SELECT *
    FROM running
    WHERE tot_p > 0 AND tot_n > 0
      AND (idx = 1 OR next_p IS NULL OR p <> next_p OR n <> next_n)
)
SELECT run_id, CAST('Infinity' AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM kept
WHERE idx = 1
UNION ALL
SELECT run_id,
       score AS threshold,
       CAST(fps AS DOUBLE) / CAST(tot_n AS DOUBLE) AS fpr,
       CAST(tps AS DOUBLE) / CAST(tot_p AS DOUBLE) AS tpr
FROM kept

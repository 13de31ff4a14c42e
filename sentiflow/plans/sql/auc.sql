-- Exact AUC per run: the share of (positive, negative) pairs where the
-- positive has the higher raw_prediction[1], ties counting one half.
WITH scored AS (
    SELECT run_id, raw_prediction[2] AS score, label = 1 AS positive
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
           p,
           n,
           coalesce(sum(p) OVER (PARTITION BY run_id ORDER BY score DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM counts
)
SELECT run_id,
       CAST(sum(p) AS BIGINT) AS positives,
       CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(n * (above + p / 2.0)) / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE))
       END AS auc
FROM running
GROUP BY run_id

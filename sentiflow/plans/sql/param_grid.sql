-- Tuning candidates per run: each reg_params element for SVM and FMC
-- (regParam) and NB (smoothing); the step size for MLP.
WITH listed AS (
    SELECT run_id,
           CASE classifier WHEN 'NB' THEN 'smoothing' ELSE 'regParam' END AS param,
           reg_params,
           unnest(generate_series(1, len(reg_params))) AS i
    FROM run_settings
    WHERE classifier IN ('SVM', 'FMC', 'NB') AND len(reg_params) > 0
)
SELECT run_id, CAST(i - 1 AS INTEGER) AS grid_pos, param, CAST(reg_params[i] AS DOUBLE) AS value
FROM listed
UNION ALL
SELECT run_id, 0 AS grid_pos, 'stepSize' AS param, CAST(step_size AS DOUBLE) AS value
FROM run_settings
WHERE classifier = 'MLP'

-- Rows of the delimited prediction export: label, raw scores and probabilities.
SELECT run_id,
       row_no,
       label,
       raw_prediction[1] AS raw0,
       raw_prediction[2] AS raw1,
       probability[1] AS prob0,
       probability[2] AS prob1
FROM predictions

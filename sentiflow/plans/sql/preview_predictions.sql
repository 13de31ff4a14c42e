-- The first 20 rows of run 13 in row order, vectors flattened.
SELECT row_no,
       label,
       sentence,
       raw_prediction[1] AS raw0,
       raw_prediction[2] AS raw1,
       probability[1] AS prob0,
       probability[2] AS prob1,
       prediction
FROM predictions
WHERE run_id = 13
ORDER BY row_no
LIMIT 20

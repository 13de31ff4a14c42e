-- Class-0 score of every prediction: probability[0], or raw_prediction[0]
-- where the model gives no probability.
SELECT run_id,
       row_no,
       label,
       CASE WHEN probability IS NULL THEN raw_prediction[1] ELSE probability[1] END AS score
FROM predictions

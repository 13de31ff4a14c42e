-- Rows of the label,score export: the class-0 score of every prediction,
-- probability[0] or, where the model gives no probability, raw_prediction[0].
SELECT run_id,
       row_no,
       label,
       CASE WHEN probability IS NULL THEN raw_prediction[1] ELSE probability[1] END AS score
FROM predictions

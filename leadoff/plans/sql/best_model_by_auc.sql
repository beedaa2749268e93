-- uses: graded, areas
SELECT
  forecast_id, model_name, roc_auc, actual,
  p_run AS predicted_proba,
  (p_run >= 0.5)::INT AS predicted_class
FROM graded
JOIN (
  SELECT * FROM areas
  WHERE roc_auc IS NOT NULL
  ORDER BY
    roc_auc DESC,
    list_position(['logistic', 'forest', 'boosted'], model_name) NULLS LAST,
    model_name
  LIMIT 1
) USING (model_name)

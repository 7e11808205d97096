-- Accuracy and class-weighted precision, recall and F1 of the rule-based scores.
WITH scored AS (
  SELECT Survived,
         CAST(CASE WHEN Sex = 'female' THEN 115 - 18 * Pclass ELSE 42 - 11 * Pclass END AS DOUBLE) / 100.0 AS score
  FROM passengers_labelled
  WHERE Pclass IS NOT NULL
),
predicted AS (
  SELECT Survived, score, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored
),
c AS (
  SELECT count(*) FILTER (WHERE Survived = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE Survived = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 1) AS tp
  FROM predicted
),
r AS (
  SELECT tn, fp, fn, tp,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / CAST(tn + fn AS DOUBLE) END AS p0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS p1,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE) END AS r0,
         CASE WHEN fn + tp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / CAST(fn + tp AS DOUBLE) END AS r1,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE CAST(tn + fp AS DOUBLE) / CAST(tn + fp + fn + tp AS DOUBLE) END AS w0,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE CAST(fn + tp AS DOUBLE) / CAST(tn + fp + fn + tp AS DOUBLE) END AS w1
  FROM c
)
SELECT CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE CAST(tn + tp AS DOUBLE) / CAST(tn + fp + fn + tp AS DOUBLE) END AS accuracy,
       w0 * p0 + w1 * p1 AS weighted_precision,
       w0 * r0 + w1 * r1 AS weighted_recall,
       w0 * (CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END)
         + w1 * (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END) AS weighted_f1
FROM r

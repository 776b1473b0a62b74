-- Ten equal-width BMI bins of the latest extract, found by comparing each value with the bin edges.
WITH m AS (
  SELECT DISTINCT person_id, height_cm, weight_kg FROM measurements WHERE snapshot = DATE '2021-06-01'
), v AS (
  SELECT round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 AS x
  FROM m WHERE height_cm IS NOT NULL AND height_cm <> 0 AND weight_kg IS NOT NULL
), s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
bins AS (
  SELECT i AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, lo, hi FROM s, range(1, 11) t(i) WHERE lo < hi
  UNION ALL SELECT 1, lo, lo, lo, hi FROM s WHERE lo = hi
)
SELECT bin::INTEGER AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE (x >= lower AND x < upper) OR (bin = 10 AND x = hi) OR (lo = hi))::BIGINT AS n
FROM bins

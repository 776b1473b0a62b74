-- Days between consecutive refills per drawer, for intervals ending with a 2020 refill.
WITH f AS (SELECT lower(med_name) AS k, med_name FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.machine, r.day, r.seq, coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         lower(trim(r.txn_type)) AS kind
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), p AS (
  SELECT machine, medication, day, lag(day) OVER (PARTITION BY machine, medication ORDER BY day, seq) AS prev_day
  FROM n WHERE kind = 'refill' AND medication IS NOT NULL
)
SELECT machine, medication, count(*)::BIGINT AS n_refills, count(day - prev_day)::BIGINT AS n_intervals,
       avg(day - prev_day) AS mean_days, min(day - prev_day)::INTEGER AS min_days, max(day - prev_day)::INTEGER AS max_days
FROM p WHERE day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY machine, medication

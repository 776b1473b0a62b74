-- 2020 refills per medication by month and by weekday, against the medication's yearly average.
WITH f AS (SELECT lower(med_name) AS k, med_name, emergency_status FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.transaction_id, r.machine, r.day,
         coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         r.txn_type, lower(trim(r.txn_type)) AS kind, r.amt_remaining, r.seq,
         f.med_name IS NOT NULL AS in_formulary, f.emergency_status
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), refills AS (
  SELECT medication, day FROM n
  WHERE kind = 'refill' AND medication IS NOT NULL AND day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
), calendar AS (
  SELECT unnest(range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY))::DATE AS day
), parts AS (
  SELECT day, 'month' AS cycle, month(day)::INTEGER AS position FROM calendar
  UNION ALL SELECT day, 'weekday', isodow(day)::INTEGER FROM calendar
), sizes AS (SELECT cycle, position, count(*)::INTEGER AS n_days FROM parts GROUP BY ALL),
totals AS (SELECT medication, count(*) AS total FROM refills GROUP BY ALL),
found AS (SELECT medication, cycle, position, count(*) AS stockouts FROM refills JOIN parts USING (day) GROUP BY ALL)
SELECT medication, cycle, position, coalesce(stockouts, 0)::BIGINT AS stockouts, n_days,
       (coalesce(stockouts, 0) / n_days) / (total / 366) AS relative_rate
FROM totals CROSS JOIN sizes LEFT JOIN found USING (medication, cycle, position)

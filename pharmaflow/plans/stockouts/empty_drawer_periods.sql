-- Periods that start in 2020 in which a drawer's balance is zero, with the day of the next positive balance.
WITH f AS (SELECT lower(med_name) AS k, med_name, emergency_status FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.transaction_id, r.machine, r.day,
         coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         r.txn_type, lower(trim(r.txn_type)) AS kind, r.amt_remaining, r.seq,
         f.med_name IS NOT NULL AS in_formulary, f.emergency_status
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), k AS (
  SELECT transaction_id, machine, medication, day, seq, amt_remaining, lag(amt_remaining) OVER w AS prev,
         min(CASE WHEN amt_remaining > 0 THEN {'day': day, 'seq': seq} END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS filled
  FROM n WHERE medication IS NOT NULL AND amt_remaining IS NOT NULL
  WINDOW w AS (PARTITION BY machine, medication ORDER BY day, seq)
)
SELECT transaction_id, machine, medication, day AS start_day, filled.day AS end_day, (filled.day - day)::INTEGER AS days_empty
FROM k WHERE amt_remaining = 0 AND (prev IS NULL OR prev <> 0) AND day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'

-- Refill cycles per drawer: a refill closes its cycle.
WITH f AS (SELECT lower(med_name) AS k, med_name, emergency_status FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.transaction_id, r.machine, r.day,
         coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         r.txn_type, lower(trim(r.txn_type)) AS kind, r.amt_remaining, r.seq,
         f.med_name IS NOT NULL AS in_formulary, f.emergency_status
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), p AS (
  SELECT n.*, lag(amt_remaining) OVER (PARTITION BY machine, medication ORDER BY day, seq) AS prev FROM n
), y AS (SELECT * FROM n WHERE day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31')
, c AS (
  SELECT n.*, 1 + coalesce(sum(CASE WHEN kind = 'refill' THEN 1 ELSE 0 END) OVER (
           PARTITION BY machine, medication ORDER BY day, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle_no
  FROM n WHERE medication IS NOT NULL
)
SELECT machine, medication, cycle_no::INTEGER AS cycle_no, min(day) AS start_day, max(day) AS end_day,
       count(*) FILTER (WHERE kind = 'withdrawal')::BIGINT AS n_withdrawals, bool_or(kind = 'refill') AS ended_by_refill
FROM c GROUP BY machine, medication, cycle_no

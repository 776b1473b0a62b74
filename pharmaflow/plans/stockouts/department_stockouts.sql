-- 2020 refills per department, each machine once per department.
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
, pm AS (SELECT machine, count(*) AS refills FROM y WHERE kind = 'refill' GROUP BY machine),
x AS (SELECT DISTINCT machine_id AS machine, department FROM machine_departments WHERE department IS NOT NULL)
SELECT department, count(DISTINCT x.machine)::BIGINT AS n_machines, coalesce(sum(pm.refills), 0)::BIGINT AS refills
FROM x LEFT JOIN pm ON pm.machine = x.machine GROUP BY department

-- Par level against the most withdrawals on seven consecutive days of 2020, per machine and medication.
WITH f AS (SELECT lower(med_name) AS k, med_name, emergency_status FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.transaction_id, r.machine, r.day,
         coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         r.txn_type, lower(trim(r.txn_type)) AS kind, r.amt_remaining, r.seq,
         f.med_name IS NOT NULL AS in_formulary, f.emergency_status
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), y AS (
  SELECT * FROM n WHERE medication IS NOT NULL AND day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
), c AS (
  SELECT machine, medication, day, count(*) AS n FROM y WHERE kind = 'withdrawal' GROUP BY ALL
), w AS (
  SELECT a.machine, a.medication, a.day, sum(b.n) AS demand
  FROM c a JOIN c b ON a.machine = b.machine AND a.medication = b.medication AND b.day BETWEEN a.day AND a.day + 6
  GROUP BY ALL
), peak AS (SELECT machine, medication, max(demand) AS demand FROM w GROUP BY ALL),
par AS (SELECT machine, medication, max(amt_remaining) AS par FROM n WHERE kind = 'refill' GROUP BY ALL),
d AS (SELECT machine, medication, any_value(emergency_status) AS status FROM y GROUP BY ALL)
SELECT d.machine, d.medication, par.par AS current_par, coalesce(peak.demand, 0)::BIGINT AS peak_demand,
       (coalesce(peak.demand, 0) - par.par)::BIGINT AS change,
       CASE d.status WHEN 'Yes' THEN true WHEN 'No' THEN false END AS emergency
FROM d LEFT JOIN par USING (machine, medication) LEFT JOIN peak USING (machine, medication)

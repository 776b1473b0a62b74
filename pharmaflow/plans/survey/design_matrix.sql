-- Intercept, covariates and treatment-coded categories, rows with any missing value left out.
SELECT uid,
       1.0 AS intercept,
       age::DOUBLE AS age,
       months_since_dx::DOUBLE AS months_since_dx,
       alc_abuse::DOUBLE AS alc_abuse,
       beck_anxiety::DOUBLE AS beck_anxiety,
       social_support::DOUBLE AS social_support,
       CASE WHEN income_cat = '200%-400% FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_200%-400% FPL",
       CASE WHEN income_cat = '400%+ FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_400%+ FPL",
       CASE WHEN income_cat = '<125% FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_<125% FPL",
       CASE WHEN ptsd_rx = 'midazolam' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_midazolam",
       CASE WHEN ptsd_rx = 'nefazodone' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_nefazodone",
       CASE WHEN ptsd_rx = 'paroxetine' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_paroxetine",
       CASE WHEN ptsd_rx = 'phenelzine' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_phenelzine",
       CASE WHEN ptsd_rx = 'sertraline' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_sertraline"
FROM (SELECT DISTINCT * FROM survey_responses)
WHERE age IS NOT NULL AND months_since_dx IS NOT NULL AND alc_abuse IS NOT NULL AND beck_anxiety IS NOT NULL AND social_support IS NOT NULL AND income_cat IN ('125%-200% FPL', '200%-400% FPL', '400%+ FPL', '<125% FPL') AND ptsd_rx IN ('clonazepam', 'midazolam', 'nefazodone', 'paroxetine', 'phenelzine', 'sertraline')

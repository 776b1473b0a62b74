-- Seeded split: 'test' when the md5-based draw of uid and seed is below 0.2.
SELECT uid, CASE WHEN ('0x' || substr(md5(uid || ':split-5393'), 1, 8))::BIGINT / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT * FROM survey_responses)
WHERE age IS NOT NULL AND months_since_dx IS NOT NULL AND alc_abuse IS NOT NULL AND beck_anxiety IS NOT NULL AND social_support IS NOT NULL

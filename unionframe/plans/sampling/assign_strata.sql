-- One row per combination of the three bins over the distinct frame, with a
-- quoted label (NULL written bare) and a dense rank in (age, race, sex)
-- order with NULL first as the key.
WITH units AS (SELECT DISTINCT * FROM sample_frame),
combos AS (
    SELECT age_bin, race_bin, sex_bin, count(*) AS units
    FROM units GROUP BY age_bin, race_bin, sex_bin
)
SELECT age_bin, race_bin, sex_bin, units,
       concat_ws(' / ',
           CASE WHEN age_bin IS NULL THEN 'NULL' ELSE '"' || replace(age_bin, '"', '""') || '"' END,
           CASE WHEN race_bin IS NULL THEN 'NULL' ELSE '"' || replace(race_bin, '"', '""') || '"' END,
           CASE WHEN sex_bin IS NULL THEN 'NULL' ELSE '"' || replace(sex_bin, '"', '""') || '"' END
       ) AS strata_label,
       CAST(dense_rank() OVER (ORDER BY age_bin NULLS FIRST, race_bin NULLS FIRST, sex_bin NULLS FIRST) AS INTEGER) AS strata_key
FROM combos

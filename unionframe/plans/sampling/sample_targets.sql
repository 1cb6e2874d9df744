-- Stratum sizes and quotas over the distinct sampling frame, n = 250000,
-- rounding half to even.
WITH units AS (SELECT DISTINCT * FROM sample_frame),
g AS (
    SELECT age_bin, sex_bin, race_bin, strata, strata_id,
           count(*) AS pop_size, sum(samp_weight) AS weighted_pop_size
    FROM units GROUP BY age_bin, sex_bin, race_bin, strata, strata_id
)
SELECT age_bin, sex_bin, race_bin, strata, strata_id, pop_size, weighted_pop_size,
       CAST(round_even(pop_size / sum(pop_size) OVER () * 250000.0, 0) AS BIGINT) AS sample_size,
       CAST(round_even(weighted_pop_size / sum(weighted_pop_size) OVER () * 250000.0, 0) AS BIGINT) AS weighted_sample_size
FROM g

-- Both quotas summed per stratum id and label.
WITH units AS (SELECT DISTINCT * FROM sample_frame),
g AS (
    SELECT age_bin, sex_bin, race_bin, strata, strata_id,
           count(*) AS pop_size, sum(samp_weight) AS weighted_pop_size
    FROM units GROUP BY age_bin, sex_bin, race_bin, strata, strata_id
),
t AS (
    SELECT strata, strata_id,
           CAST(round_even(pop_size / sum(pop_size) OVER () * 250000.0, 0) AS BIGINT) AS sample_size,
           CAST(round_even(weighted_pop_size / sum(weighted_pop_size) OVER () * 250000.0, 0) AS BIGINT) AS weighted_sample_size
    FROM g
)
SELECT strata_id, strata, CAST(sum(sample_size) AS BIGINT) AS sample_size,
       CAST(sum(weighted_sample_size) AS BIGINT) AS weighted_sample_size
FROM t GROUP BY strata_id, strata
ORDER BY strata_id NULLS LAST, strata NULLS LAST

-- The first quota rows of each stratum in md5('42:' || id) order, with the
-- quota taken from the weighted_sample_size column of the targets.
WITH units AS (SELECT DISTINCT * FROM sample_frame),
g AS (
    SELECT age_bin, sex_bin, race_bin, strata, strata_id,
           count(*) AS pop_size, sum(samp_weight) AS weighted_pop_size
    FROM units GROUP BY age_bin, sex_bin, race_bin, strata, strata_id
),
t AS (
    SELECT strata,
           CAST(round_even(pop_size / sum(pop_size) OVER () * 250000.0, 0) AS BIGINT) AS sample_size,
           CAST(round_even(weighted_pop_size / sum(weighted_pop_size) OVER () * 250000.0, 0) AS BIGINT) AS weighted_sample_size
    FROM g
),
q AS (SELECT strata, sum(weighted_sample_size) AS quota FROM t WHERE strata IS NOT NULL GROUP BY strata),
r AS (
    SELECT u.*, q.quota,
           row_number() OVER (
               PARTITION BY u.strata
               ORDER BY md5('42:' || CAST(u.affiliate_id AS VARCHAR)),
                        u.affiliate_id NULLS FIRST, u.age_bin NULLS FIRST, u.race_bin NULLS FIRST,
                        u.sex_bin NULLS FIRST, u.strata_id NULLS FIRST, u.samp_weight NULLS FIRST
           ) AS rn
    FROM units u JOIN q ON u.strata = q.strata
)
SELECT affiliate_id, age_bin, race_bin, sex_bin, strata, strata_id FROM r WHERE rn <= quota

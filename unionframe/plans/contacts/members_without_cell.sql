-- Members no non-NULL vendor cell refers to (id read as a number), flagged
-- when a no-cell list refers to them.
WITH cell_refs AS (
    SELECT DISTINCT ref FROM (SELECT CASE WHEN TRY_CAST(trim(member_id) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(member_id) AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(trim(member_id) AS DECIMAL(38,9)) AS BIGINT) END AS ref FROM cell_matches WHERE cell IS NOT NULL) WHERE ref IS NOT NULL
),
list_refs AS (
    SELECT DISTINCT ref FROM (SELECT CASE WHEN TRY_CAST(trim(member_id) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(member_id) AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(trim(member_id) AS DECIMAL(38,9)) AS BIGINT) END AS ref FROM no_cell_lists) WHERE ref IS NOT NULL
)
SELECT DISTINCT m.affiliate_id, (m.affiliate_id IN (SELECT ref FROM list_refs)) AS on_no_cell_list
FROM member_match m
WHERE m.affiliate_id NOT IN (SELECT ref FROM cell_refs)

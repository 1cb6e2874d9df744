-- Per local: distinct members, those with a known cell, and the share.
WITH cell_refs AS (
    SELECT DISTINCT ref FROM (SELECT CASE WHEN TRY_CAST(trim(member_id) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(member_id) AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(trim(member_id) AS DECIMAL(38,9)) AS BIGINT) END AS ref FROM cell_matches WHERE cell IS NOT NULL) WHERE ref IS NOT NULL
),
per_local AS (SELECT DISTINCT union_local, affiliate_id FROM member_match)
SELECT union_local, count(*) AS members,
       count(*) FILTER (WHERE affiliate_id IN (SELECT ref FROM cell_refs)) AS members_with_cell,
       count(*) FILTER (WHERE affiliate_id IN (SELECT ref FROM cell_refs)) / count(*) AS cell_share
FROM per_local GROUP BY union_local

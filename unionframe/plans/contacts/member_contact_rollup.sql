-- One row per member: sorted distinct ten-digit cells and sorted distinct
-- trimmed lower-case e-mails.
WITH c AS (
    SELECT ref AS affiliate_id, list_sort(list(DISTINCT phone)) AS cells FROM (
        SELECT CASE WHEN TRY_CAST(trim(member_id) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(member_id) AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(trim(member_id) AS DECIMAL(38,9)) AS BIGINT) END AS ref, CASE WHEN length(CASE WHEN length(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g') END) = 10 THEN (CASE WHEN length(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g') END) END AS phone FROM cell_matches
    ) WHERE ref IS NOT NULL AND phone IS NOT NULL
    GROUP BY ref
),
e AS (
    SELECT affiliate_id,
           coalesce(list_sort(list(DISTINCT nullif(lower(trim(personal_email)), ''))
                    FILTER (WHERE nullif(lower(trim(personal_email)), '') IS NOT NULL)), CAST([] AS VARCHAR[])) AS emails
    FROM member_match GROUP BY affiliate_id
)
SELECT e.affiliate_id, coalesce(c.cells, CAST([] AS VARCHAR[])) AS cells, e.emails,
       CAST(len(coalesce(c.cells, CAST([] AS VARCHAR[]))) AS BIGINT) AS n_cells
FROM e LEFT JOIN c ON c.affiliate_id = e.affiliate_id

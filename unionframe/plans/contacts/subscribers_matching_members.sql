-- Distinct (phone, member_id) where a subscriber phone equals a vendor cell,
-- both as ten digits, with the subscriber rows per phone.
WITH s AS (
    SELECT phone, count(*) AS subscriber_rows
    FROM (SELECT CASE WHEN length(CASE WHEN length(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g') END) = 10 THEN (CASE WHEN length(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(phone_number AS VARCHAR), '[^0-9]', '', 'g') END) END AS phone FROM sms_subscribers) WHERE phone IS NOT NULL GROUP BY phone
),
c AS (
    SELECT DISTINCT phone, member_id FROM (SELECT CASE WHEN length(CASE WHEN length(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g') END) = 10 THEN (CASE WHEN length(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g'), 2) ELSE regexp_replace(CAST(cell AS VARCHAR), '[^0-9]', '', 'g') END) END AS phone, member_id FROM cell_matches) WHERE phone IS NOT NULL
)
SELECT c.phone, c.member_id, s.subscriber_rows FROM c JOIN s ON c.phone = s.phone

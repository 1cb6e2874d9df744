-- Distinct MD contacts from the text and e-mail subscriber lists, aligned by name.
SELECT DISTINCT * FROM (
    SELECT phone_number AS cell, first_name AS first, last_name AS last,
           CAST(union_local AS VARCHAR) AS local, state, congressional_district,
           partisanship_model AS partisanship, source
    FROM sms_subscribers WHERE state = 'MD'
    UNION ALL
    SELECT CAST(cell_phone AS VARCHAR), first_name, last_name, union_local, state,
           congressional_district, partisanship_model, source
    FROM email_subscribers WHERE state = 'MD'
)

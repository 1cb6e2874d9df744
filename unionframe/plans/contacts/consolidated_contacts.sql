-- Distinct union of MD member contacts and MD subscriber contacts.
SELECT DISTINCT * FROM (
    SELECT m.affiliate_id, c.cell, m.firstname, m.lastname, m.union_local AS local, m.state,
           m.congressionaldistrict AS congressional_district, m.partisanscore AS partisanship, c.source
    FROM member_match m
    LEFT JOIN cell_matches c ON c.member_id = CAST(m.affiliate_id AS VARCHAR)
    WHERE m.state = 'MD'
    UNION ALL
    SELECT CAST(NULL AS BIGINT), phone_number, first_name, last_name, CAST(union_local AS VARCHAR),
           state, congressional_district, partisanship_model, source
    FROM sms_subscribers WHERE state = 'MD'
    UNION ALL
    SELECT CAST(NULL AS BIGINT), CAST(cell_phone AS VARCHAR), first_name, last_name, union_local,
           state, congressional_district, partisanship_model, source
    FROM email_subscribers WHERE state = 'MD'
)

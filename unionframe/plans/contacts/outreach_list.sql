-- All e-mail subscribers, plus MD members on each no-cell list, each distinct row once.
SELECT DISTINCT * FROM (
    SELECT CAST(NULL AS BIGINT) AS affiliate_id, dwid, CAST(cell_phone AS VARCHAR) AS cell, email,
           first_name AS first, last_name AS last, union_local AS local,
           registration_address_line_1 AS addr_1, registration_address_line_2 AS addr_2,
           registration_address_city AS city, registration_address_state AS reg_state,
           registration_address_zip AS zip, county_name AS county, congressional_district, state,
           partisanship_model AS partisanship, best_phone, CAST(NULL AS VARCHAR) AS member_type, source
    FROM email_subscribers
    UNION ALL
    SELECT m.affiliate_id, NULL, n.cell, m.personal_email, m.firstname, m.lastname, m.union_local,
           m.regaddrline1, m.regaddrline2, m.regaddrcity, m.regaddrstate, m.regaddrzip, m.countyname,
           m.congressionaldistrict, m.state, m.partisanscore, m.phone, 'regular', 'orion'
    FROM member_match m
    JOIN no_cell_lists n ON n.member_id = CAST(m.affiliate_id AS VARCHAR) AND n.list_name = 'members_no_cell'
    WHERE m.state = 'MD'
    UNION ALL
    SELECT m.affiliate_id, NULL, NULL, NULL, m.firstname, m.lastname, m.union_local,
           m.regaddrline1, m.regaddrline2, m.regaddrcity, m.regaddrstate, m.regaddrzip, m.countyname,
           m.congressionaldistrict, m.state, m.partisanscore, m.phone, 'retiree', 'orion'
    FROM member_match m
    JOIN no_cell_lists n ON n.member_id = CAST(m.affiliate_id AS VARCHAR) AND n.list_name = 'retirees_no_cell'
    WHERE m.state = 'MD'
)

-- MD members with each cell row whose id text equals the member id.
SELECT m.affiliate_id, c.cell, m.firstname, m.lastname, m.union_local, m.state,
       m.congressionaldistrict, m.partisanscore, c.source
FROM member_match m
LEFT JOIN cell_matches c ON c.member_id = CAST(m.affiliate_id AS VARCHAR)
WHERE m.state = 'MD'

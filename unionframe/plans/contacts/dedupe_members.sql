-- One row per member id: latest updated_at (NULL earliest), ties to the
-- smallest row column by column with NULL first.
SELECT * FROM (SELECT DISTINCT * FROM member_match)
QUALIFY row_number() OVER (
    PARTITION BY affiliate_id
    ORDER BY updated_at DESC NULLS LAST, firstname NULLS FIRST, lastname NULLS FIRST,
             personal_email NULLS FIRST, phone NULLS FIRST, district_or_region NULLS FIRST,
             union_local NULLS FIRST, regaddrline1 NULLS FIRST, regaddrline2 NULLS FIRST,
             regaddrcity NULLS FIRST, regaddrstate NULLS FIRST, regaddrzip NULLS FIRST,
             countyname NULLS FIRST, congressionaldistrict NULLS FIRST, state NULLS FIRST,
             partisanscore NULLS FIRST
) = 1

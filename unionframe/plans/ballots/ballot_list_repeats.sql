-- Members on two or more ballot-list rows, with their rosters and the
-- number of distinct chosen addresses (NULLs equal).
WITH l AS (
    SELECT col5_member_number, roster,
           CASE WHEN mail_address_line_1 IS NULL
                THEN {'a': col14_address2, 'b': col13_address1, 'c': col16_city, 'd': col17_province_state, 'e': col18_zip}
                ELSE {'a': mail_address_line_1, 'b': mail_address_line_2, 'c': mail_address_city, 'd': mail_address_state, 'e': mail_address_zip}
           END AS address
    FROM matched_roster
    WHERE roster IN ('pending', 'on_leave') AND receive_ballot = 'Y'
)
SELECT col5_member_number, count(*) AS rows, list_sort(list(DISTINCT roster)) AS rosters,
       count(DISTINCT address) AS distinct_addresses
FROM l GROUP BY col5_member_number HAVING count(*) >= 2

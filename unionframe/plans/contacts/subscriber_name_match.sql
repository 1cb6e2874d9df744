-- Every subscriber against every member of the same state, kept if the names are within one edit.
WITH s AS (
    SELECT DISTINCT lower(trim(email)) AS email, lower(trim(state)) AS state, lower(trim(first_name)) || ' ' || lower(trim(last_name)) AS name
    FROM email_subscribers WHERE trim(email) <> '' AND trim(state) <> '' AND trim(first_name) <> '' AND trim(last_name) <> ''
),
m AS (
    SELECT affiliate_id, lower(trim(personal_email)) AS member_email, lower(trim(state)) AS state, lower(trim(firstname)) || ' ' || lower(trim(lastname)) AS name
    FROM members WHERE trim(state) <> '' AND trim(firstname) <> '' AND trim(lastname) <> ''
),
pairs AS (
    SELECT a.state, a.name, b.name AS member_name, levenshtein(a.name, b.name) AS edits
    FROM (SELECT DISTINCT state, name FROM s) a JOIN (SELECT DISTINCT state, name FROM m) b
    ON a.state = b.state AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
),
found AS (
    SELECT email, affiliate_id, CAST(min(edits) AS INTEGER) AS edits, coalesce(bool_or(member_email = email), false) AS same_email
    FROM s JOIN pairs USING (state, name) JOIN m ON m.state = s.state AND m.name = pairs.member_name GROUP BY ALL
)
SELECT email, affiliate_id, edits, same_email, count(*) OVER (PARTITION BY email) AS members FROM found

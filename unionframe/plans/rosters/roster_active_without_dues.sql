-- Rows reported Active (trimmed, any case) whose dues are not deducted.
SELECT employer_code, submitted_on, id_value, member_status, dues_deducted, no_dues_reason
FROM employer_roster
WHERE lower(trim(member_status)) = 'active'
  AND (dues_deducted IS NULL OR lower(trim(dues_deducted)) <> 'yes')

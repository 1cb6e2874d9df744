-- Every line holding characters above code point 127, with their count.
SELECT file_name, line_no, CAST(length(record) - length(regexp_replace(record, '[^\x00-\x7F]', '', 'g')) AS BIGINT) AS non_ascii_chars
FROM dues_lines
WHERE length(record) > length(regexp_replace(record, '[^\x00-\x7F]', '', 'g'))

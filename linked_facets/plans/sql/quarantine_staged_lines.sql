-- uses: checked_lines
SELECT line_no, collection, reason, bad_fields, line FROM checked_lines WHERE reason IS NOT NULL

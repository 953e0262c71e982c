SELECT poll_id, position, observed_at, id, bad_fields
FROM $checked_quotes
WHERE bad_fields <> ''

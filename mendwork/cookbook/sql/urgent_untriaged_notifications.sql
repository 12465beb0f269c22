SELECT nota, in_progress AND regexp_matches(status, 'IMED|PRIA') AND NOT triaged AS is_match
FROM ${classified_notifications}

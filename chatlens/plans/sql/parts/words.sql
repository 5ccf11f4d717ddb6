len(regexp_extract_all(message, '[^\t\n\x0B\f\r ]+'))
  + CASE WHEN message = '' OR regexp_matches(message, '^[\t\n\x0B\f\r ]+[^\t\n\x0B\f\r ]') THEN 1 ELSE 0 END

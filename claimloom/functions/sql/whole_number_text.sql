-- The digits before any decimal point, without leading zeros.
CASE
    WHEN regexp_full_match($1, ' *[0-9]+(\.[0-9]+)? *')
    THEN coalesce(nullif(ltrim(split_part(trim($1, ' '), '.', 1), '0'), ''), '0')
END

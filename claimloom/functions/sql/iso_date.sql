-- Year, month and day with dashes; null if unreadable.
CASE
    WHEN regexp_full_match($1, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *') AND trim($1, ' ') NOT LIKE '0000%'
    THEN try_cast(trim($1, ' ') AS DATE)
END

-- A spreadsheet day number up to the end of the year 9999, or else day-first text.
CASE
    WHEN NOT regexp_full_match($1, ' *[0-9]+ *') THEN day_first($1)
    WHEN try_cast($1 AS INTEGER) <= DATE '9999-12-31' - DATE '1899-12-30'
    THEN DATE '1899-12-30' + try_cast($1 AS INTEGER)
END

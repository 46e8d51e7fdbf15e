-- Day, month and year in any of the accepted spellings; null if unreadable.
list_transform(
    [regexp_extract(
        trim($1, ' '), '^([0-9]{1,2})[-/. ]([0-9]{1,2}|[A-Za-z]+)[-/. ]([0-9]{4}|[0-9]{2})$', ['d', 'm', 'y']
    )],
    lambda part: try(make_date(
        CASE
            WHEN length(part.y) = 4 THEN nullif(try_cast(part.y AS INTEGER), 0)
            WHEN part.y >= '69' THEN 1900 + try_cast(part.y AS INTEGER)
            ELSE 2000 + try_cast(part.y AS INTEGER)
        END,
        coalesce(try_cast(part.m AS INTEGER), month(try_strptime('1 ' || part.m, ['%d %B', '%d %b']))),
        try_cast(part.d AS INTEGER)
    ))
)[1]

-- A plain decimal number in cents; null in any other form.
CASE WHEN regexp_full_match($1, '-?[0-9]{1,15}(\.[0-9]+)?') THEN try_cast($1 AS DECIMAL(18, 2)) END

-- The text without any Unicode white space.
regexp_replace($1, '[\x{9}-\x{D}\x{85}\p{Z}]', '', 'g')

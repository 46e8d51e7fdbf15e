-- Null for the texts that stand for a missing value.
nullif(nullif($1, ''), 'NA')

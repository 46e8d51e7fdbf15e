SELECT raw_type, claim_type FROM lookup_sheets WHERE sheet = 'claim_type'

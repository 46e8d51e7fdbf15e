SELECT * FROM claim_register

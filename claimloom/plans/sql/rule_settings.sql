SELECT * FROM default_rule_settings

"""Key columns, claim types and outcomes shared across plans."""

# A legacy claim is identified by member number and standardized claim type.
CLAIM_KEY = ("member_number", "claim_type")

# In the register, migrated and current claims also have a benefit id.
REGISTER_KEY = ("member_number", "benefit_id", "claim_type")

# Income claims pay a monthly amount; all other types pay a lump sum.
INCOME = "DII"

# Maps 'Death', as used by the current system and one regulator, to the legacy system's claim type.
DEATH_TYPES = {"Death": "Death with TI"}

# Outcomes that the pipeline stages assign to undecided claims.
NEEDS_INVESTIGATION = "Needs Investigation"
UNDER_ASSESSMENT = "Under Assessment"

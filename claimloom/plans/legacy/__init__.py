"""Legacy-system claims, reconstructed from its reports, its ledger and external returns."""

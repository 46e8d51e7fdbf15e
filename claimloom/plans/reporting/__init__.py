"""Reports for pricing, reserving and regulatory returns."""

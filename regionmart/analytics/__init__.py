"""Reports on rents, rates, supply and listings, built on the warehouse models."""

"""Warehouse models: staging, the affordability mart and the star schema."""

"""Select landed workbooks and clean their sheets for loading into the raw tables."""

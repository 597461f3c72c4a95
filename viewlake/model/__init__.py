"""The data model: typed silver tables and the gold star schema."""

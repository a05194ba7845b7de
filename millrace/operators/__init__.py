"""DataFrame-to-DataFrame operators. They depend on column names, but not on specific tables or files."""

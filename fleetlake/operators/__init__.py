"""DataFrame operators: profiles, checks, cleansing, loads, the star schema and reports."""

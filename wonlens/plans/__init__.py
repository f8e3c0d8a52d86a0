"""End-to-end runs, the SQL route and table writers."""

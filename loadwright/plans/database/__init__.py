"""Jobs whose source or target is a SQL database."""

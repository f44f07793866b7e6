"""Jobs that fetch, validate and profile responses from the user and city services."""

"""Jobs that load user service responses into the keyed user table."""

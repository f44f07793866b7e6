"""Jobs that process city data from the air-quality API and from delivered files."""

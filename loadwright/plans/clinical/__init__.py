"""Jobs that process patient, disease and diagnosis data."""

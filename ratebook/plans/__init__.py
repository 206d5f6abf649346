"""Exchange-rate and billing jobs."""

"""End-to-end jobs, and the reports that combine operators with fitted models."""

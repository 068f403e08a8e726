"""Reports on visits, labs, bills and patients."""

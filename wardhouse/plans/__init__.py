"""Pipeline stages from CSV exports to the star schema: ingest, landing, staging, silver and marts."""

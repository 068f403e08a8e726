"""Access control: row-level security on visits, column masking on patients, and audits of both."""

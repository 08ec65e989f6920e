"""DataFrame-to-DataFrame operators: ingest, sequencing, history, documents and contracts."""

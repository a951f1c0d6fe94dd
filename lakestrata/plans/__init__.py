"""Stage plans: ingest (pages to bronze), curation (bronze to silver), summary (silver to
gold), and the runners that chain them per run date."""

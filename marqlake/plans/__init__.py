"""Jobs over a folder of lakehouse tables: reports, ingest and table maintenance."""

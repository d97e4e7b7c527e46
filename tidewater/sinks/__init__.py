"""Writers: plain tables, quarantine tables, wide-column cells, keyed upsert logs, keyed records."""

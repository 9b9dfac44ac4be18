"""Published tables: day ledgers, upserts and atomically switched snapshots."""

"""Writers for plain file output, upsert tables and versioned snapshots."""

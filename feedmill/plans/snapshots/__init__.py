"""Jobs that maintain and analyze versioned snapshots of database tables."""

"""Table readers, declared schemas, snapshots and exports."""

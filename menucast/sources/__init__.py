"""Input schemas, table readers and the versioned table store."""

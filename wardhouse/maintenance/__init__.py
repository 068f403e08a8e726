"""Table maintenance: deletes, merges, history, recovery and clustering."""

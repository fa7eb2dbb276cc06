"""Table-to-table operators: cleaning, lineage stamps, version resolution, feature matching."""

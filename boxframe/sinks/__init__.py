"""Writers for tables, metrics and individually named files. Rerunning a writer never duplicates rows."""

"""Jobs: the per-table load, the batch run, request replay, and named jobs over a landing store."""

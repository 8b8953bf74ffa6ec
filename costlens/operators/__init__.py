"""Pure DataFrame -> DataFrame operators (merges, windows, marts, checks, reports)."""

"""Case lookups, vaccine reports, drug vs. vaccine comparisons and dashboard views."""

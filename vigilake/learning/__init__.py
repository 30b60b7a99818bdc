"""Models fitted to the reports: odds of death, triage scores, length of stay and syndromes."""

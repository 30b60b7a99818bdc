"""Safety analyses: signals, associations, duplicate cases and spelling variants."""

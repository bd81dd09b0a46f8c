"""Store results and intermediate tables, and publish them to readers."""

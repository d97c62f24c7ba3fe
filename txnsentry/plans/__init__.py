"""Jobs that compose operators and write tables: loads, merges, history, the screening run."""

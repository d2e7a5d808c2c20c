"""Jobs: each reads the input tables from a folder and composes operators into one plan."""

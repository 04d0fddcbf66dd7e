"""Named jobs: read a folder of tables, run operators, write outputs, return a result."""

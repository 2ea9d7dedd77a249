"""End-to-end jobs: each reads a folder of input tables and returns (and writes) one result."""

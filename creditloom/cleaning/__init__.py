"""Clean the eight raw extracts into typed bank tables with English codes."""

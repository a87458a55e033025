"""Reports and analyses that read the core tables and marts."""

"""Multi-step jobs: loading raw files and rebuilding tables and marts in order."""

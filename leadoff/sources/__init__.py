"""Data I/O: input schemas, CSV import and export, restartable stages and merged tables."""

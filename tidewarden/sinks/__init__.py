"""Writers: table formats, catalog registration, CSV export, cells and backups."""

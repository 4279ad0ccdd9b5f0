"""Reading and writing the archive: tables, listing pages, CSV files, year folders."""

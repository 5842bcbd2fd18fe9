"""Data sources: tables, landed CSV files, workbooks, shapefiles, feed responses and dataset catalogs."""

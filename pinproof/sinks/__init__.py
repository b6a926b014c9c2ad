"""Writers for workbooks, GeoJSON, vector tiles and per-regency Parquet."""

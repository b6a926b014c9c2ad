"""Readers for JSON downloads, listing files, GeoJSON and workbooks."""

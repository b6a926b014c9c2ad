"""End-to-end jobs, from input folders to stored tables and exported files."""

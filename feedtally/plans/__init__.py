"""Reports and jobs wired to stored tables: each takes (spark, tables_dir)."""

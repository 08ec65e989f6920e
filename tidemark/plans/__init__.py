"""Jobs and reports built from the operators; each report takes (spark, folder)."""

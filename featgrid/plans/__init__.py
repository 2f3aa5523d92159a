"""Jobs over the offer-response tables, each a function of (spark, base_dir)."""

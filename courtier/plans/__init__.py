"""Jobs over a data folder: each query of the library as a function of (spark, data_dir)."""

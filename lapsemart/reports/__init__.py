"""Reports that read from ``data_dir``, either a warehouse or a directory of Parquet tables."""

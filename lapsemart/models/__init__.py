"""Statistical models of clients and lapse volumes, trained with Spark ML."""

"""ETL jobs that load source data through the bronze, silver and gold layers."""

"""Jobs: reports, checks, ingestion and ledger upkeep, each a (spark, tables_dir) function."""

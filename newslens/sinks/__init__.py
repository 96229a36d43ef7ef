"""Writers: results to Parquet or JDBC, records to the topic, the model store."""

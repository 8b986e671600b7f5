"""Sources and sinks for posts: topics, archives, Parquet tables and databases."""

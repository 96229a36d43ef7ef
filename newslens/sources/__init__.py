"""Readers: stored tables, the CSV corpus, the topic and feed as streams, JDBC results."""

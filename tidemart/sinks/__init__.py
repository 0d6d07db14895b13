"""Writers: summary tables, topics and the dimension store."""

"""Sources and sinks: the landed tables, Bronze JSON pages, the paged
remote API, Silver and Gold Parquet folders, and JDBC publishing."""

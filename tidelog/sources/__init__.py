"""Sources and sinks: text lines, delimited files, directory, socket and topic
streams; text, Avro, Parquet, console and topic outputs."""

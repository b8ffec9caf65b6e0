"""Sources and sinks: broker records, archived files, the lake and Avro archives."""

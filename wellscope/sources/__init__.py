"""Table readers, upload decoding and sinks."""

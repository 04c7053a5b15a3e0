"""Sources and sinks: the project's tables, text/CSV/LIBSVM readers, inline tables, writers."""

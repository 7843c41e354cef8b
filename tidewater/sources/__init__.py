"""Readers and writers: declared-schema table loads, delimited/JSON/whole-file readers,
JDBC copies, incremental imports and the keyed snapshot store."""

"""Readers and writers for files, exports, snapshots, workbooks and JDBC tables."""

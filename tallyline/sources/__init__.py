"""Readers and writers: table scans, JDBC, the change topic and the ledger store."""

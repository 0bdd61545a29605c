"""Readers and writers: typed ingestion of the experiment tables and result sinks."""

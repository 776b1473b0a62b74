"""Readers and writers: declared table schemas, delimited text, archives, workbooks."""

"""Readers: table folders, delimited and text files, catalog tables, databases, topics and
wide-column stores."""

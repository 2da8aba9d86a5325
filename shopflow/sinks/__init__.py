"""Writers: delimited and text files, ORC, catalog tables, databases, search indexes and topics."""

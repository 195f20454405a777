"""Reading and writing the extracts, the partitioned lakes and facts, and relational tables."""

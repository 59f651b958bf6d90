"""Reading and writing the ticketing tables and their raw feeds."""

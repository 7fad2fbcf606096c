"""Reading landed tables and CSV objects, and the load log."""

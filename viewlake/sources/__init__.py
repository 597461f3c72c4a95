"""Reading and writing: feed schemas, archives, landed pages, stored tables and run logs."""

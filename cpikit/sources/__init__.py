"""Reading stored tables and delivered files, and writing results."""

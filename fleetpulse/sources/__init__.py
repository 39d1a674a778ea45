"""Source system readers and storage for job output tables and files."""

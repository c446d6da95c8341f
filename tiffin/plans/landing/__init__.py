"""Plans for the CSV and JSON landing files from remote sites."""

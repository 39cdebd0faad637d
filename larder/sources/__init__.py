"""The three source systems and their readers for files, databases and paginated APIs."""

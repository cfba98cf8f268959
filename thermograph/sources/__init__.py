"""Reading and writing readings, uploaded lines and stored documents."""

"""Reading the exports and fetching documents."""

"""Reading landed tables, pages, payloads, documents and files; versioned outputs."""

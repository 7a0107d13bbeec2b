"""Project portfolio analyses, both standalone and combined with the indicators."""

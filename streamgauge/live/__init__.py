"""Long-running programs: a producer that appends to the event tables and a streaming consumer."""

"""Text-corpus operators: classification, search, archiving, de-duplication and mixing."""

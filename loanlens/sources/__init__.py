"""Table readers, delivered-file parsing, storage layout and writers, and catalog publishing."""

"""Training-corpus operators: filtering, deduplication, mixing, archiving, tokenising, scoring, search."""

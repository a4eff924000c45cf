"""Training-data operators for document corpora: filtering, copies, leaks, privacy, tokens, search."""

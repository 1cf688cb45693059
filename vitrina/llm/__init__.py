"""Training-corpus operators: scans, scores, deduplication, decontamination and tokenising."""

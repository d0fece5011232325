"""Jobs that prepare text for training language models: filters, deduplication, decontamination, scoring, mixing."""

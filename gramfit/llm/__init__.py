"""Jobs that prepare text for training language models: extraction, formatting, cleaning, packing."""

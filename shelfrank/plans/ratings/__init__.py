"""Jobs that build the rating matrix for training, profile it and audit dropped reviews."""

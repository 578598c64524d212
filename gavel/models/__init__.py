"""Models trained on cleaned trades. Training and scoring both run as Spark jobs over the full dataset."""

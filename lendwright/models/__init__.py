"""Models trained on lending history. Training and inference both run on the cluster."""

"""Batch processing of request logs for the desk's two procedures: issuing and returning books."""

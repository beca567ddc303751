"""Lending analytics: fine history, rankings, membership, inventory and graph analysis."""

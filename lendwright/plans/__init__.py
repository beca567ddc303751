"""Multi-step workflows. Each can be restarted after an interruption."""

"""Restartable jobs that combine the operators with stored tables and checkpoints."""

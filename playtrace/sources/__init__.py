"""Readers and writers of logs, the actor lookup and stored segments."""

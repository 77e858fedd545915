"""Readers and writers: the drop folder, snapshot documents and the stored tables."""

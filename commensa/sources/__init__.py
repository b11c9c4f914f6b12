"""Readers and writers. Writers never overwrite or delete data; they fail if the output already exists."""

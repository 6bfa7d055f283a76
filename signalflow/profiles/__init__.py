"""A keyed profile table and its change log: updates, deletes, counters and collections."""

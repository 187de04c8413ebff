"""Generic DataFrame operators: keep-first dedup and upsert, Type 2 history, point-in-time
lookups, role counts and top-k, sessionization, ordered windows with halos, fault
injection, sampling, and iterative graph algorithms."""

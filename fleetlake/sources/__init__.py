"""Readers and writers: the stored tables, the landing zone and the bronze parse of its lines."""

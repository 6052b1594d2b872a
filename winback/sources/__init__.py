"""Readers and writers for the shop's raw tables and the stored tables derived from them."""

"""Operators for preparing large text corpora: sharding, search, duplicate removal, filtering and tokens."""

"""Schemas, readers and writers for the JSON feed, XML route requests and stored tables."""

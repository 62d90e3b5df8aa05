"""Readers for tables, text, Kafka topics and databases, each with an explicit schema."""

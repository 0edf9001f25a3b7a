"""Readers and writers for image folders, feature files, tables, JSON documents and models."""

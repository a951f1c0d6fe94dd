"""Readers and writers: feed pages, the dated lake layers and a live paged HTTP source."""

"""Readers and writers: broker records, captures, corpus, archives and stores."""

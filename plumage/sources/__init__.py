"""Readers and writers: text lines, side files, kinds files, ARFF, vote files."""

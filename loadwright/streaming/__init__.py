"""Structured Streaming jobs over landed files.

Each run processes the available files and then stops. Checkpoints are stored in `out_dir`, so a
run with the same directory resumes where the last one stopped. Late data is always accepted, so
none of the jobs uses a watermark.
"""

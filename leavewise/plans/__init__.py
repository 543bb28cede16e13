"""The study's reports as DataFrame-to-DataFrame functions."""

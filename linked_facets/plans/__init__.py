"""Jobs on the bioactivity data.

A job takes a session and its `source`, and returns a DataFrame. Its further parameters have
defaults, so each job also serves as a saved search. Jobs that publish take an `output` location.
"""
